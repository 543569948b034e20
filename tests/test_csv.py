"""Tests for parsing CSV from string columns and files. All malformed files are synthetic."""

import csv
import io
import random
import re
from calendar import monthrange
from datetime import datetime
from itertools import product

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import transform

from tests.samples import (
    HEADER,
    ORDERS,
    make_orders_csv,
    order_lines,
    sheets,
    make_uploads_df,
)
from tests.support import (
    NAN,
    assert_same_rows,
    executed_plans,
    settings,
    table,
    collect_tuples,
)
from tillwise.functions import csv_text
from tillwise.functions.columns import MissingColumnsError
from tillwise.functions.parsing import MISSING_TOKENS
from tillwise.jobs import order_dataset, order_ingest, sales_dashboard, sheet_report
from tillwise.session import create_small_dataframe
from tillwise.sources import csv_files, csv_records
from tillwise.sources import sheets as sheet_source
from tillwise.sources import uploads as upload_source
from tillwise.sources.tables import ORDER_COLUMNS

SPECIAL_CHAR_TEXT = st.text(alphabet='a,"\r\n\\ \t#é\u2028', max_size=6)
VALID_RECORD = ",".join(map(str, ORDERS[0]))


@examples(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    records=st.lists(
        st.lists(SPECIAL_CHAR_TEXT, min_size=2, max_size=4), min_size=30, max_size=60
    )
)
def test_csv_writer_output_round_trips(spark, records):
    texts = []
    for ending, quoting in [("\n", csv.QUOTE_ALL), ("\r\n", csv.QUOTE_MINIMAL)]:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=ending, quoting=quoting).writerows(records)
        texts += [
            buffer.getvalue(),
            "\ufeff\n \t\r\n" + buffer.getvalue().removesuffix(ending),
        ]
    texts_df = create_small_dataframe(spark, [(text,) for text in texts], "text string")
    parsed_df = texts_df.select(transform(csv_text.records("text"), csv_text.fields))
    assert collect_tuples(parsed_df) == [(records,)] * len(texts)


def test_parses_large_fields_and_records_without_truncation(spark):
    text = '"' + 'x""\n' * 200_000 + '"' + ",y" * 100_000 + "\n" * 100_000
    fields = (
        csv_text.with_header(
            create_small_dataframe(spark, [(text,)], "csv_text string")
        )
        .first()
        .header
    )
    assert fields == ['x"\n' * 200_000] + ["y"] * 100_000


def test_upload_validation_assigns_first_matching_status(spark):
    cases = [
        (None, "no_file", None),
        ("", "empty", None),
        ("\ufeff\n  \n", "empty", None),
        (HEADER.replace("region", " region") + "\nx,y", "missing_columns", None),
        (HEADER.replace(",", ";"), "missing_columns", None),
        (f'{HEADER},"note\n{VALID_RECORD}', "bad_records", None),
        (f"{HEADER}\n{VALID_RECORD}\n{VALID_RECORD},", "bad_records", None),
        (HEADER, "ok", 0),
        (
            f"\ufeff{HEADER}\r\n\r\n{VALID_RECORD}\r\n{VALID_RECORD}\r\nshort\r\n,",
            "ok",
            4,
        ),
    ]
    validated_df = upload_source.validate_uploads(
        make_uploads_df(spark, [text for text, _, _ in cases])
    )
    assert collect_tuples(validated_df, "status", "row_count") == [
        case[1:] for case in cases
    ]
    assert all(
        (row.reason is None) == (row.status == "ok") for row in validated_df.collect()
    )


@pytest.mark.parametrize("extra_columns", [0, 150])
def test_upload_validation_accepts_only_valid_values(spark, extra_columns):
    dates = product((2024, 2025), range(14), (0, 1, *range(28, 33)))
    cases = {
        f"{year}-{m:02}-{d:02},c,p,n,1,1": 1 <= m <= 12
        and 1 <= d <= monthrange(year, m)[1]
        for year, m, d in dates
    }
    cases |= {f"2024-01-01,c,p,n,{2**63 - offset},1": offset > 0 for offset in (0, 1)}
    cases |= {
        f"2024-01-01,c,p,n,1,{price}": price == "1."
        for price in ("1.", "1.2.3", ".", "1d")
    }
    cases |= {
        f"2024-01-01,c,p,{name},1,1": name != '"a""'
        for name in ('"a""', 'a"b', '"a,\n"b')
    }
    padding = ",x" * extra_columns
    texts = [f"{HEADER}{padding}\no,{case},r,s{padding}\r\n" for case in cases]
    results = upload_source.validate_uploads(make_uploads_df(spark, texts)).collect()
    assert {case: row.status == "ok" for case, row in zip(cases, results)} == cases


def test_header_check_lists_missing_and_extra_columns(spark):
    header = (
        HEADER.replace("region", '"Region"').replace("quantity", '"quantity"')
        + ",revenue,a,a"
    )
    assert collect_tuples(
        upload_source.check_headers(make_uploads_df(spark, [header + "\nx", None]))
    ) == [
        (1, 12, "region", "Region|a|revenue", False),
        (2, 0, "|".join(sorted(ORDER_COLUMNS)), "", False),
    ]


def test_maps_fields_by_name_and_preserves_extra_columns(spark, out):
    reordered_csv = (
        f"revenue,note,{','.join(reversed(ORDER_COLUMNS))},note\n"
        'junk,rush,Consumer, North ,2.5,4,"Desk ""XL"",\nOak\\",p1,N/A,2024-03-10 02:30:00,o1,x\n'
        ",,,,1e1,NA"
    )
    version = order_ingest.run(
        make_uploads_df(spark, [reordered_csv, f"{HEADER}\n{VALID_RECORD}\no2,never"]),
        out,
    )
    order_date = datetime(2024, 3, 10, 2, 30)
    name = 'Desk "XL",\nOak\\'
    assert collect_tuples(
        version.read("orders"), "record_no", *ORDER_COLUMNS, "revenue", "extras"
    ) == [
        (
            1,
            "o1",
            order_date,
            None,
            "p1",
            name,
            4,
            2.5,
            " North ",
            "Consumer",
            10,
            {"note": "rush"},
        ),
        (2, *[None] * 6, 10.0, None, None, None, {"note": None}),
    ]
    rejected_df = version.read("files").filter("status <> 'ok'")
    assert collect_tuples(rejected_df, "file_name", "reason") == [
        ("file2.csv", "bad_date in record 2")
    ]


def test_quarantine_reports_first_error_for_each_bad_record(spark, out):
    records = [
        VALID_RECORD,
        "o,2025-02-30,c,p,n,two,85d,r,s",
        "o,NA,c,p,n,3.0,85d,r,s",
        'o,,c,p,n,3,"12,50",r,s',
        "o,never,c,p,n,1,1,r,s,surplus",
        'o,never,c,p,"cut,\noff,1,1,r,s,t,u',
    ]
    texts = ["\n".join([HEADER, *records]), "order_id,order_date\no,never"]
    quarantine_df = order_ingest.quarantine(make_uploads_df(spark, texts), out).read(
        "quarantine"
    )
    assert collect_tuples(
        quarantine_df, "record_no", "reason", "bad_value", "record"
    ) == [
        (2, "bad_date", "2025-02-30", records[1]),
        (3, "bad_quantity", "3.0", records[2]),
        (4, "bad_price", "12,50", records[3]),
        (5, "surplus_fields", None, records[4]),
        (6, "unclosed_quote", None, records[5]),
    ]
    assert collect_tuples(quarantine_df.select("file_name").distinct()) == [
        ("file1.csv",)
    ]


def test_startup_loads_either_file_or_fallback(spark):
    uploads_df = make_uploads_df(
        spark,
        [
            make_orders_csv(ORDERS[2]),
            HEADER,
            make_orders_csv(ORDERS[2], ["o", "never"]),
        ],
    )
    summary_df = order_ingest.summarize_startup_loads(
        uploads_df, order_lines(spark)
    ).orderBy("upload_id")
    assert collect_tuples(
        summary_df, "source", "row_count", "revenue", "last_date", "reason"
    ) == [
        ("file", 1, 50, datetime(2024, 1, 2), None),
        ("file", 0, 0, None, None),
        ("fallback", 9, 600, datetime(2024, 1, 20), "bad_date in record 2"),
    ]


def test_sheet_report_breaks_top_sales_ties_by_record_order(spark, out):
    texts = [
        None,
        "price,product,units_sold\n10,Lamp,9\n10,Lamp,9\n40f,Rug,9\n50, Desk ,2.0",
        "product,units_sold,price\nChair,1,100\nShort",
        "product,price\nSofa,900",
    ]
    version = sheet_report.run(sheets(spark, texts), out)
    assert collect_tuples(version.read("summary")) == [(7, 4, 380, " Desk ", 100)]
    assert collect_tuples(version.read("first_records"), "sheet_id", "record_no")[
        3:
    ] == [(2, 4), (3, 1)]
    assert collect_tuples(version.read("columns"), "data_type", "non_null") == [
        ("text", 7),
        ("float", 5),
        ("float", 5),
    ]
    assert collect_tuples(sheet_report.summary(version.read("records").limit(0))) == [
        (0, 0, 0, None, None)
    ]


def test_sheet_schema_is_inferred_from_all_values(spark):
    texts = ['a,b,c,d,e,a\n1,"2",TRUE,NA,1, 1,surplus\n-3,3.0,false,,true', "only", ""]
    schemas_df = sheet_source.infer_schemas(sheets(spark, texts)).orderBy(
        "sheet_id", "column_no"
    )
    assert collect_tuples(
        schemas_df, "column_name", "inferred_type", "records", "non_null"
    ) == [
        ("a", "integer", 2, 2),
        ("b", "float", 2, 2),
        ("c", "boolean", 2, 2),
        ("d", "empty", 2, 0),
        ("e", "text", 2, 2),
        ("a", "text", 2, 1),
        ("only", "empty", 0, 0),
    ]


def use_split_size(spark, block_bytes):
    """Temporarily limit each input partition to ``block_bytes`` bytes."""
    return settings(spark, {"spark.sql.files.maxPartitionBytes": str(block_bytes)})


@pytest.mark.parametrize("block_bytes", [2**27, 400], ids=["whole files", "blocks"])
def test_file_and_upload_parsers_agree_on_random_text(spark, tmp_path, block_bytes):
    rng = random.Random(block_bytes)
    fragments = [
        '5" nail',
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\n",
        "\r\n",
        "\r",
        "x",
        '"a\nb"',
        ",,LOST",
    ]
    texts = ["".join(rng.choices(fragments, k=600)) for _ in range(10)]
    # csv.reader is the reference. An unclosed quote makes the sentinel line part of the last field.
    parsed = [
        list(csv.reader(io.StringIO(f"{text}\nend", newline=""))) for text in texts
    ]
    well_formed = {
        n: [*filter(None, rows)]
        for n, (*rows, last) in enumerate(parsed)
        if last == ["end"]
    }
    for index, text in enumerate(texts):
        (tmp_path / f"{index:02}").write_bytes(text.encode())
    with use_split_size(spark, block_bytes):
        records = csv_records.read_records(spark, str(tmp_path))
    assert int(records.cut_off_file[-2:]) == min(
        set(range(len(texts))) - well_formed.keys()
    )

    file_records = collect_tuples(
        records.rows.orderBy("file", "place").select("file", csv_text.fields("text"))
    )
    parse_expr = transform(csv_text.records("csv_text"), csv_text.fields)
    upload_records = collect_tuples(make_uploads_df(spark, texts).select(parse_expr))
    for index, expected in well_formed.items():
        assert [
            fields for file, fields in file_records if int(file[-2:]) == index
        ] == expected
        assert upload_records[index] == (expected,)


def named(*product_names):
    return [VALID_RECORD.replace("Desk Oak", name) for name in product_names]


@pytest.mark.parametrize("block_bytes", [2**27, 200], ids=["whole files", "blocks"])
@pytest.mark.parametrize(
    ("records", "status"),
    [
        (named('5" nail', '"a\nb"', '6" nail'), "ok"),
        (named('5" nail', '"a\nb"'), "ok"),
        (named('5" nail', '"never closed', *["plain"] * 20), "bad_records"),
        ([VALID_RECORD + ",,LOST", VALID_RECORD + ",NA,LOST"], "bad_records"),
    ],
    ids=["two inch marks", "one inch mark", "unclosed quote", "surplus after a gap"],
)
def test_file_validation_matches_upload_validation(
    spark, tmp_path, block_bytes, records, status
):
    text = "\n".join([HEADER, *records])
    (tmp_path / "orders.csv").write_text(text)
    with use_split_size(spark, block_bytes):
        file_result = csv_files.validate_orders(spark, str(tmp_path))
    uploads_df = make_uploads_df(spark, [text])
    assert (
        file_result.status
        == upload_source.validate_uploads(uploads_df).first().status
        == status
    )
    if status == "ok":
        file_orders_df = file_result.lines.orderBy(csv_files.FILE_ORDER)
        upload_orders_df = upload_source.parse_order_records(uploads_df)
        assert collect_tuples(file_orders_df, *ORDER_COLUMNS) == collect_tuples(
            upload_orders_df, *ORDER_COLUMNS
        )


def test_conflicting_extra_column_names_are_suffixed(spark, tmp_path):
    (tmp_path / "orders.csv").write_text(
        f"Region,,{HEADER},Revenue\na,b,{VALID_RECORD},c"
    )
    (row,) = csv_files.load_or_fallback(
        spark, str(tmp_path), order_lines(spark)
    ).lines.collect()
    assert (row["Region_"], row["_"], row["Revenue_"]) == ("a", "b", "c")
    assert (row.region, row.revenue) == ("North", 100)


def test_sheet_report_preserves_file_and_record_order(spark, tmp_path, out):
    sheets_dir = tmp_path / "sheets"
    sheets_dir.mkdir()
    filler_records = "1,Pin,1\n" * 50
    (sheets_dir / "b.csv").write_text(
        f"price,product,units_sold\n50,Desk,2\n1,Rug,NA\n{filler_records}"
    )
    (sheets_dir / "a.csv").write_text(
        "product,units_sold,price\nLamp,9,2.5\nChair,1,100"
    )
    version = sheet_report.run_from_path(spark, str(sheets_dir), out)
    assert collect_tuples(version.read("summary")) == [(54, 53, 272.5, "Chair", 100)]
    assert collect_tuples(version.read("columns"), "data_type") == [
        ("text",),
        ("integer",),
        ("float",),
    ]
    details_df = (
        sheet_report.with_totals(version.read("records")).orderBy("record_no").limit(3)
    )
    assert collect_tuples(
        details_df, "record_no", "product", "total_sales", "best"
    ) == [
        (1, "Lamp", 272.5, False),
        (2, "Chair", 272.5, True),
        (3, "Desk", 272.5, False),
    ]


@pytest.mark.parametrize("block_bytes", [2**27, 1_500], ids=["whole files", "blocks"])
@examples(max_examples=2, deadline=None, derandomize=True, database=None)
@given(names=st.lists(SPECIAL_CHAR_TEXT, min_size=150, max_size=200))
def test_csv_export_round_trips(spark, tmp_path_factory, block_bytes, names):
    names = [*names, 'a,"b"\n\n' * 1_000]
    names = [*names, "NA", None, "a\r\nb", "\r", "\ufeffx", "nul\x00", "x" * 70_000]
    order_date = datetime(2024, 3, 10, 2, 30, 0, 123456)
    rows = [
        {
            "line_id": n,
            "order_date": order_date,
            "product_name": name,
            "segment": name,
            "unit_price": NAN,
        }
        for n, name in enumerate(names)
    ]
    lines_df = table(spark, "order_lines", rows)
    export_dir = str(tmp_path_factory.mktemp("export") / "orders")
    csv_files.export_csv(lines_df.select(*reversed(lines_df.columns)), export_dir)
    with use_split_size(spark, block_bytes):
        loaded_df = csv_files.load_orders(spark, export_dir, {"line_id": "integer"})
        actual = collect_tuples(
            loaded_df, "line_id", "order_date", "product_name", "segment", "unit_price"
        )
    expected_names = [None if name in MISSING_TOKENS else name for name in names]
    assert_same_rows(
        actual,
        [(n, order_date, name, name, None) for n, name in enumerate(expected_names)],
    )


def test_each_file_in_directory_is_parsed_with_its_own_header(spark, tmp_path):
    multiline_record = VALID_RECORD.replace("Desk Oak", '"Desk\r\nOak"')
    reordered_lines = [
        ",".join(reversed(text.split(",")))
        for text in (HEADER + ",note", VALID_RECORD + ",rush")
    ]
    contents = {
        "large plain.csv": "\n".join(["\ufeff" + HEADER, *[VALID_RECORD] * 40]),
        "large [broken].csv": "\r\n".join(
            ["", HEADER, *[multiline_record, "", VALID_RECORD] * 15]
        ),
        "Jo's 100%.csv": "\n".join(reordered_lines),
        "blank.csv": "\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    with use_split_size(spark, 700):
        loaded_df = csv_files.load_orders(spark, str(tmp_path))
        actual = collect_tuples(
            loaded_df.groupBy("product_name", "segment", "revenue", "note").count()
        )
    assert_same_rows(
        actual,
        [
            ("Desk Oak", "Consumer", 100.0, None, 55),
            ("Desk\r\nOak", "Consumer", 100.0, None, 15),
            ("Desk Oak", "Consumer", 100.0, "rush", 1),
        ],
    )


@pytest.mark.parametrize("block_bytes", [2**27, 8], ids=["whole files", "blocks"])
def test_handles_line_endings_and_blank_lines_at_any_split_size(
    spark, tmp_path, block_bytes
):
    contents = {
        'a,b\r\n1,"x\r\ny"\r\n': [(1, "x\r\ny")],
        'a,b\n2,"x\ry"\n': [(2, "x\ry")],
        ' \n\na,b\n3,"x\n \ny"\n  \n4,z': [(3, "x\n \ny"), (4, "z")],
        "a,b\n5,x\r\n6,y\n": [(5, "x"), (6, "y")],
        '\ufeff"a",b\n7,5" nail\n': [(7, '5" nail')],
    }
    for index, content in enumerate(contents):
        (tmp_path / f"{index}.csv").write_bytes(content.encode())
    with use_split_size(spark, block_bytes):
        actual = collect_tuples(csv_files.scan_csv(spark, str(tmp_path)))
    assert sorted(actual) == [row for rows in contents.values() for row in rows]


def test_scan_csv_infers_column_types(spark, tmp_path):
    path = tmp_path / "any.csv"
    path.write_text(
        "n,x.y,flag,day,word,gap\n1,2,True,2024-01-05,40f,\nNA,2.5,false,,7,N/A\n"
    )
    scanned_df = csv_files.scan_csv(spark, str(path), date_columns=["day"])
    expected_types = [
        "bigint",
        "double",
        "boolean",
        "timestamp_ntz",
        "string",
        "string",
    ]
    assert [data_type for _, data_type in scanned_df.dtypes] == expected_types
    assert_same_rows(
        scanned_df.collect(),
        [
            (1, 2.0, True, datetime(2024, 1, 5), "40f", None),
            (None, 2.5, False, None, "7", None),
        ],
    )


def test_integers_beyond_64_bits_are_read_as_strings(spark, tmp_path):
    (tmp_path / "codes.csv").write_text(f"code\n1\n{10**20}")
    assert collect_tuples(csv_files.scan_csv(spark, str(tmp_path))) == [
        ("1",),
        (str(10**20),),
    ]


def test_uses_fallback_for_corrupt_gzip_file(spark, tmp_path):
    (tmp_path / "sales.csv.gz").write_text("not compressed at all")
    result = csv_files.load_or_fallback(spark, str(tmp_path), order_lines(spark))
    assert result.source == "fallback" and "cannot be read" in result.reason


def test_load_orders_raises_on_invalid_export(spark, tmp_path):
    bad_path = tmp_path / "bad.csv"
    records_by_error = {
        "unreadable order_date: never": "o,never",
        "surplus field: x": VALID_RECORD + ",x",
        "surplus field: ": VALID_RECORD + ",,LOST",
    }
    for expected_error, records in records_by_error.items():
        bad_path.write_text(f"{HEADER}\n{records}")
        with pytest.raises(PySparkException, match=expected_error), use_split_size(
            spark, 100
        ):
            csv_files.load_orders(spark, str(bad_path)).collect()
    (tmp_path / "short.csv").write_text(HEADER.removesuffix(",segment"))
    with pytest.raises(MissingColumnsError, match="segment"):
        csv_files.load_orders(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("content", "rows", "reason"),
    [
        (make_orders_csv(*ORDERS[:2]), 2, None),
        (None, 9, "does not exist"),
        ("", 9, "missing required columns"),
        (make_orders_csv(ORDERS[0], ["o", "never"]), 9, "unreadable order_date"),
        (f"{HEADER}\n{VALID_RECORD},x", 9, "surplus field"),
        (f'{HEADER}\n{VALID_RECORD}\no,"cut off', 9, "unclosed quote"),
    ],
    ids=["valid", "absent", "empty", "bad date", "surplus field", "cut off"],
)
def test_uses_fallback_for_missing_or_invalid_export(
    spark, tmp_path, content, rows, reason
):
    path = tmp_path / "sales.csv"
    if content is not None:
        path.write_text(content)
    result = csv_files.load_or_fallback(spark, str(path), order_lines(spark))
    assert result.lines.filter("revenue > 0").count() == rows
    assert result.source == ("fallback" if reason else "file")
    assert reason in result.reason if reason else result.reason is None


def test_header_lookup_uses_broadcast_semi_join(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b" \t\r\n" * 20 + b'"x\n\ny",z\r1,2\n' + b"3,4\n" * 50
    )
    (tmp_path / "b.csv").write_bytes(b"z\n5")
    (tmp_path / "c.csv").write_bytes(b"\r\n")
    with use_split_size(spark, 41):
        headers_df = csv_records.read_records(spark, str(tmp_path)).headers
    with executed_plans(spark) as plans:
        assert sorted(collect_tuples(headers_df, "text")) == [('"x\n\ny",z',), ("z",)]
    assert "BroadcastHashJoin LeftSemi" in plans[0] and "SortMergeJoin" not in plans[0]


def test_dashboard_startup_parses_export_once(spark, tmp_path, out):
    path = tmp_path / "orders.csv"
    path.write_text(make_orders_csv(*ORDERS))
    with executed_plans(spark) as plans:
        version = sales_dashboard.run_from_path(
            spark, str(path), out, order_lines(spark, [])
        )
    assert collect_tuples(version.read("totals")) == [(600, 8, 75)]
    assert sum("try_cast(" in plan for plan in plans) == 1


def test_replace_preserves_file_order_without_string_sort_keys(spark, tmp_path, out):
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    for name, num_records in [("b", 30), ("a", 2), ("c", 5)]:
        records = named(*(f"{name}{n:02}" for n in range(num_records)))
        (export_dir / f"{name}.csv").write_text("\n".join([HEADER, *records]))
    with executed_plans(spark) as plans:
        version = order_dataset.replace_from_path(spark, str(export_dir), out)
    product_names = collect_tuples(version.read("orders"), "product_name")
    assert product_names == sorted(product_names) and len(product_names) == 37
    sort_keys = re.findall(rf"{csv_files.FILE_ORDER}:struct<([^>]*)>", "".join(plans))
    assert sort_keys and not any("string" in key for key in sort_keys)
