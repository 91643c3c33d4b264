import random
from collections import Counter

import corpus_pipeline
from tests.llm.corpora import (
    documents,
    junk,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
BENCHMARK_SCHEMA = "item_id long, text string"


def write_tables(spark, tables_dir, docs, labels, benchmark_items) -> str:
    docs.write.parquet(str(tables_dir / "documents.parquet"))
    make_df(spark, labels, LABELS_SCHEMA).write.parquet(
        str(tables_dir / "labels.parquet")
    )
    make_df(spark, benchmark_items, BENCHMARK_SCHEMA).write.parquet(
        str(tables_dir / "benchmark.parquet")
    )
    return str(tables_dir)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    rng = random.Random(0)
    question = prose(rng, 30)
    clean = [(i, prose(rng, 100 + i), f"source{i % 4}") for i in range(240)]
    low_quality = [(300 + i, junk(rng, 80), "source0") for i in range(40)]
    duplicates = [
        (400, clean[7][1], "source1"),
        (401, clean[8][1] + " Then more.", None),
    ]
    contaminated = [
        (500, f"{prose(rng, 200)}\n{question}", "source2"),
        (501, question, "source2"),
    ]
    docs = documents(
        spark,
        clean + low_quality + duplicates + contaminated + edge_case_rows() + clean[:1],
    )
    docs = with_conflicting_columns(docs, "score", "n_hit", "copies", "epoch")
    labels = [(i, 1, 0) for i in range(0, 240, 2)] + [(None, 1, None), (3, None, 0)]
    tables_dir = write_tables(spark, tmp_path, docs, labels, [(1, question), (2, None)])

    input_columns, rows_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, tables_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.columns == input_columns + ["size", "shard", "slot"] * (
            name == "sharding"
        )
        rows_by_stage[name] = [
            row for row in docs.collect() if row.doc_id in range(1000)
        ]
    ids_by_stage = {
        name: sorted(row.doc_id for row in rows) for name, rows in rows_by_stage.items()
    }

    assert ids_by_stage["quality"] == [0, *range(240), 400, 401, 500, 501]
    assert ids_by_stage["near_duplicates"] == [*range(240), 500, 501]
    texts = {row.doc_id: row.text for row in rows_by_stage["decontamination"]}
    assert texts == {row[0]: row[1] for row in clean} | {
        500: contaminated[0][1].replace(question, "\n.")
    }
    assert all(
        row.n_chars == len(row.text) and row.score == "score"
        for row in rows_by_stage["sharding"]
    )
    source_counts = Counter(row.source for row in rows_by_stage["mixing"])
    assert (
        source_counts["source0"] == 120
        and max(Counter(ids_by_stage["mixing"]).values()) == 2
    )
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]


def test_handles_empty_corpus(spark, tmp_path):
    tables_dir = write_tables(spark, tmp_path, documents(spark, []), [], [])
    assert corpus_pipeline.run(spark, tables_dir).count() == 0


def test_cli_writes_shards(spark, tmp_path):
    docs = documents(spark, [(1, "One text."), (2, "Another text.")])
    tables_dir = write_tables(spark, tmp_path / "tables", docs, [], [])

    corpus_pipeline.main(["--tables", tables_dir, "--output", f"{tmp_path}/out"])

    shard_counts = spark.read.parquet(f"{tmp_path}/out/shards").groupBy("shard").count()
    assert sorted(count for _, count in shard_counts.collect()) == [1, 2]
