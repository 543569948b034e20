"""Per-stage and end-to-end tests for the corpus pipeline, using a synthetic corpus."""

import pytest
from pyspark.sql.functions import avg, isnotnull, length, lit

import corpus_pipeline
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_extra_columns_unchanged,
    documents,
    random_text,
    read_stored_table,
    with_conflicting_columns,
)
from tests.support import Stopped
from tillwise.session import create_small_dataframe
from tillwise.sources.scratch import materialize

BENCHMARK_ITEM = random_text(-1, 20)
FOOTER = "\n".join(random_text(seed, 6) for seed in (-2, -3, -4))
CLEAN_DOCS = [(n, random_text(100 + n, 150)) for n in range(40)]
TOXIC_DOCS = [(n, random_text(100 + n, 150) + " zorkwit" * 4) for n in range(40, 60)]
INJECTED_DOCS = [
    (100, f"{random_text(1_000, 50)}\n{FOOTER}"),
    (101, f"{random_text(1_001, 50)}\n{FOOTER}"),
    (102, FOOTER),
    (103, CLEAN_DOCS[0][1] + " postscript"),
    (104, f"{random_text(1_002, 300)} {BENCHMARK_ITEM}"),
]
OUTPUT_COLUMNS = "toxic severity n_removed_lines kept contaminated".split()


def write_corpus(spark, folder, rows):
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    with_conflicting_columns(docs, *OUTPUT_COLUMNS).write.parquet(
        f"{folder}/documents.parquet"
    )
    labels = create_small_dataframe(
        spark, [(n, int(n >= 40)) for n in range(55)], "doc_id long, toxic int"
    )
    labels.write.parquet(f"{folder}/labels.parquet")
    items = create_small_dataframe(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    items.write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_drops_only_expected_documents(spark, out):
    write_corpus(spark, out, CLEAN_DOCS + TOXIC_DOCS + INJECTED_DOCS + EDGE_CASE_ROWS)
    docs = read_stored_table(spark, out)
    *cleaning_stages, (_, tokenize) = corpus_pipeline.STAGES
    dropped_ids = {}
    for name, stage in cleaning_stages:
        output_df = materialize(stage(spark, docs, out), name)
        assert output_df.schema == docs.schema
        dropped_df = docs.select("doc_id").exceptAll(output_df.select("doc_id"))
        dropped_ids[name], docs = (
            sorted(row.doc_id for row in dropped_df.collect()),
            output_df,
        )
    assert dropped_ids == {
        "toxicity": [doc_id for doc_id, _ in TOXIC_DOCS],
        "line_dedup": [102],
        "near_dedup": [103, 9003, 9004],
        "decontamination": [104],
    }
    rows = {row.doc_id: row for row in docs.collect()}
    assert rows[100].text.endswith(FOOTER) and rows[101].text == random_text(1_001, 50)
    assert rows[101].n_chars == len(rows[101].text)
    assert {row[name] for row in rows.values() for name in OUTPUT_COLUMNS} == {"mine"}

    encoded = tokenize(spark, docs, out).collect()
    assert len(encoded) == docs.count()
    assert all(row.lossless and row.n_tokens == len(row.token_ids) for row in encoded)
    assert_extra_columns_unchanged(encoded)


def test_interrupted_job_resumes_unless_input_changed(
    spark, tmp_path, monkeypatch, capsys
):
    def interrupt(*_):
        raise Stopped

    def run_only(*stage_names):
        patched_stages = [
            (name, stage if name in stage_names else interrupt)
            for name, stage in stages
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", patched_stages)
        corpus_pipeline.main([input_dir, str(tmp_path / "out")], spark)

    input_dir = str(tmp_path / "in")
    stages = corpus_pipeline.STAGES
    write_corpus(spark, input_dir, CLEAN_DOCS + TOXIC_DOCS + INJECTED_DOCS)
    with pytest.raises(Stopped):
        run_only("toxicity", "line_dedup")
    run_only("near_dedup", "decontamination", "sentencepiece")
    _, counts, paths = zip(
        *(line.split("\t") for line in capsys.readouterr().out.splitlines())
    )
    assert counts == ("45", "44", "43", "42", "42")
    encoded = spark.read.parquet(paths[-1]).filter("lossless").collect()
    assert sorted(row.doc_id for row in encoded) == [*range(40), 100, 101]

    new_docs = (
        read_stored_table(spark, input_dir)
        .limit(1)
        .withColumn("doc_id", lit(200).cast("long"))
    )
    new_docs.write.mode("append").parquet(f"{input_dir}/documents.parquet")
    with pytest.raises(ValueError, match="other input files"):
        run_only()


def test_handles_empty_corpus(spark, out):
    write_corpus(spark, out, [])
    assert corpus_pipeline.run(spark, out).count() == 0


def test_end_to_end_on_stored_corpus(spark, data_dir):
    result = corpus_pipeline.run(spark, data_dir)
    by_label = (
        read_stored_table(spark, data_dir, "labels")
        .join(result, "doc_id", "left")
        .groupBy("toxic")
    )
    retention_rates = dict(
        by_label.agg(avg(isnotnull("n_tokens").cast("int"))).collect()
    )
    assert retention_rates[0] > 0.8 and retention_rates[1] == pytest.approx(0, abs=0.05)
    assert result.select("decoded_sha256").distinct().count() == result.count()
