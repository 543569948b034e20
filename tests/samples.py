"""Small synthetic test tables whose expected results can be computed by hand."""

from datetime import datetime

from tests.support import NAN, table
from tillwise.sources.tables import ORDER_COLUMNS

HEADER = ",".join(ORDER_COLUMNS)

# Covers a two-line order, date gaps, a tied segment and customers in two regions.
ORDERS = [
    ("o1", "2024-01-01", "c1", "p1", "Desk Oak", 1, 100.0, "North", "Consumer"),
    ("o1", "2024-01-01", "c1", "p2", "Lamp Red", 2, 10.0, "North", "Corporate"),
    ("o2", "2024-01-02", "c2", "p2", "Lamp Red", 5, 10.0, "South", "Corporate"),
    ("o3", "2024-01-04", "c2", "p3", "Desk Pine", 1, 80.0, "South", "Corporate"),
    ("o4", "2024-01-05", "c3", "p2", "Lamp Red", 6, 10.0, "North", "Consumer"),
    ("o5", "2024-01-09", "c3", "p3", "Desk Pine", 1, 80.0, "North", "Consumer"),
    ("o6", "2024-01-10", "c2", "p2", "Lamp Red", 4, 10.0, "North", "Consumer"),
    ("o7", "2024-01-15", "c4", "p1", "Desk Oak", 1, 100.0, "South", "Home Office"),
    ("o8", "2024-01-20", "c3", "p2", "Lamp Red", 7, 10.0, "South", "Corporate"),
]

# Covers nulls in every column, returns, duplicates, spelling variants and New York's DST gap.
EDGE_CASE_ORDERS = [
    (None,) * 9,
    (
        "o1",
        "2024-03-10 02:30:00",
        "c1",
        "P001",
        "\u00a0Desk\tOak",
        -1,
        99.99,
        "North",
        "Consumer",
    ),
    ("o9", "2024-04-01", "c5", "P001", "Desk Oak", 3, NAN, "North", "Consumer"),
    ("o9", "2025-09-30", "c5", "P004", " ", 3, 0.333, "North", "Consumer"),
    ("o9", "2025-09-30 00:00:01", "c5", "P004", "", None, 5.0, "North", "Consumer"),
    (None, "2024-06-01", "c6", "P007", "E\u0301tagère", 2, 0.1, "ALL", ""),
    (None, "2024-06-01", "c6", "P007", "Étagère", 2, 0.1, "", None),
    ("o10", None, "c7", "P002", None, 4, 2.5, "West", None),
    ("o10", None, "c7", "P002", None, 4, 2.5, "West", None),
    (
        "o11",
        "2025-12-31 20:00:00",
        None,
        None,
        "\U0001f4a1 Lamp",
        1,
        7.0,
        "north",
        "\uff21",
    ),
    ("", "2025-01-01", "", "", "Rug", 0, 0.0, "North ", "\U0001f4a1"),
]


def order_lines(spark, rows=ORDERS, first_id=1):
    lines = []
    for line_id, row in enumerate(rows, start=first_id):
        line = dict(zip(ORDER_COLUMNS, row), line_id=line_id)
        line["order_date"] = line["order_date"] and datetime.fromisoformat(
            line["order_date"]
        )
        lines.append(line)
    return table(spark, "order_lines", lines)


def make_orders_csv(*rows):
    return "\n".join([HEADER, *(",".join(map(str, row)) for row in rows)]) + "\n"


def make_uploads_df(spark, csv_texts, days=None, first_id=1):
    """Build uploads with IDs from ``first_id``, dated on the given January days (default: 1st)."""
    rows = [
        {
            "upload_id": upload_id,
            "file_name": f"file{upload_id}.csv",
            "uploaded_at": datetime(2025, 1, days[index] if days else 1),
            "csv_text": text,
        }
        for index, (upload_id, text) in enumerate(enumerate(csv_texts, start=first_id))
    ]
    return table(spark, "order_uploads", rows)


def sheets(spark, csv_texts):
    rows = [
        {"sheet_id": sheet_id, "file_name": "sheet.csv", "csv_text": text}
        for sheet_id, text in enumerate(csv_texts, start=1)
    ]
    return table(spark, "shop_sheets", rows)
