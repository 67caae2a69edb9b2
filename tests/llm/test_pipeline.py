"""Test the exact queries against reference SQL, and the full pipeline on a synthetic corpus with injected defects."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from gatelens.llm import queries, sql
from gatelens.llm.__main__ import main
from gatelens.llm.corpus import read_table
from gatelens.sources.scratch import materialize
from tests.llm.support import documents, replace_random_words, generate_text
from tests.support import assert_same_rows, collect_by_key, rows_of


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.near_duplicate_components, sql.NEAR_DUPLICATE_COMPONENTS),
        (queries.benchmark_contamination, sql.BENCHMARK_CONTAMINATION),
    ],
    ids=["near duplicates", "contamination"],
)
def test_query_matches_reference_sql(spark, data_root, query, statement):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.read_parquet(f"{data_root}/sf0.01/{table}.parquet").create_view(table)
        result = conn.execute(statement)
        expected = [
            dict(zip([column[0] for column in result.description], row))
            for row in result.fetchall()
        ]
    assert_same_rows(query(spark, data_root / "sf0.01"), expected)


def write_input_tables(
    spark,
    data_dir,
    rows: list[tuple],
    labels: dict[int, tuple[int, int]],
    benchmark_text: str,
) -> None:
    docs_df = documents(spark, rows, "lang string, source string, n_chars long")
    pq.write_table(docs_df.toArrow(), data_dir / "documents.parquet")
    label_rows = [
        {"doc_id": doc_id, "quality": quality, "toxic": toxic}
        for doc_id, (quality, toxic) in labels.items()
    ]
    pq.write_table(pa.Table.from_pylist(label_rows), data_dir / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        data_dir / "benchmark.parquet",
    )


def test_each_stage_removes_only_its_target_defects(spark, tmp_path):
    rng = random.Random(17)
    clean = {doc_id: generate_text(rng, 120) for doc_id in range(80)} | {
        80: generate_text(rng, 30_000)
    }
    low_quality = {
        doc_id: generate_text(rng, 60).replace(" ", "### ")
        for doc_id in range(100, 140)
    }
    toxic = {doc_id: f"{generate_text(rng, 120)} grumble" for doc_id in range(200, 240)}
    passage = generate_text(rng, 51)
    benchmark_text = generate_text(rng, 14)
    injected = {
        300: clean[1],
        301: replace_random_words(rng, clean[2], 1),
        302: None,
        303: "",
        304: f"{generate_text(rng, 99)} {benchmark_text}",
    }
    unique_prefixes = {
        305: f"{generate_text(rng, 90)} x",
        306: f"{generate_text(rng, 90)} y",
    }
    injected |= {
        doc_id: f"{text} {passage}" for doc_id, text in unique_prefixes.items()
    } | {307: passage}
    labels = {doc_id: (1, 0) for doc_id in range(60)} | {
        doc_id: (0, 0) for doc_id in range(100, 130)
    }
    labels |= {doc_id: (1, 1) for doc_id in range(200, 230)}
    texts = clean | low_quality | toxic | injected
    rows = [
        (doc_id, text, rng.choice(["en", None]), f"src{doc_id % 5}", len(text or ""))
        for doc_id, text in texts.items()
    ]
    write_input_tables(spark, tmp_path, [*rows, rows[0]], labels, benchmark_text)

    docs_df = read_table(spark, tmp_path, "documents")
    columns = docs_df.columns
    remaining_ids = set(texts)
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES,
        [{*low_quality, *toxic, 302, 303}, {300, 301}, {307}, {304}],
    ):
        docs_df = materialize(stage(spark, docs_df, tmp_path))
        remaining_ids -= removed_ids
        assert (
            docs_df.columns == columns
            and {row["doc_id"] for row in rows_of(docs_df)} == remaining_ids
        )
    docs_by_id = collect_by_key(docs_df, "doc_id")
    assert {
        doc_id: row["text"] for doc_id, row in docs_by_id.items()
    } == clean | unique_prefixes | {305: injected[305]}
    assert all(
        row["n_chars"] == len(row["text"]) and row["row"] == "extra"
        for row in docs_by_id.values()
    )

    mixed_rows = rows_of(corpus_pipeline.mix_sources(spark, docs_df, tmp_path))
    assert sum(row["tokens_taken"] for row in mixed_rows) == sum(
        len(row["text"].split()) for row in docs_by_id.values()
    )
    # Exclude the long document: it raises the token budget too high for the other domains to meet their weights.
    mixed_rows = rows_of(
        corpus_pipeline.mix_sources(spark, docs_df.filter("doc_id <> 80"), tmp_path)
    )
    web_tokens = sum(
        row["tokens_taken"] for row in mixed_rows if row["domain"] == "web"
    )
    assert web_tokens / sum(row["tokens_taken"] for row in mixed_rows) == pytest.approx(
        queries.DOMAIN_WEIGHTS["web"], abs=0.001
    )
    assert all(row["text"] == docs_by_id[row["doc_id"]]["text"] for row in mixed_rows)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_input_tables(spark, tmp_path, [], {1: (1, 0)}, "an item")
    assert rows_of(corpus_pipeline.run(spark, tmp_path)) == []


def test_cli_writes_query_output(spark, data_root, tmp_path):
    main(
        [
            "training_conversations",
            f"--data-dir={data_root}/sf0.001",
            f"--output={tmp_path}/chats",
        ]
    )
    conv_ids_df = (
        read_table(spark, data_root / "sf0.001", "conversations")
        .select("conv_id")
        .distinct()
    )
    assert pq.read_table(tmp_path / "chats").num_rows == conv_ids_df.count()


def test_repeated_passage_removal_uses_one_python_worker_per_task(spark, capsys):
    rng = random.Random(5)
    passage = generate_text(rng, 60)
    unique_prefix = f"{generate_text(rng, 40)} x"
    texts = {1: passage, 2: passage, 3: f"{unique_prefix}{passage}", 4: None}
    docs_df = documents(
        spark,
        [(doc_id, text, len(text or "")) for doc_id, text in texts.items()],
        "n_chars long",
    )
    deduplicated_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, "")
    deduplicated_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    actual = sorted(
        (row.doc_id, row.text, row.n_chars) for row in deduplicated_df.collect()
    )
    assert actual == [
        (1, passage, len(passage)),
        (3, unique_prefix, len(unique_prefix)),
        (4, None, None),
    ]
