from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, length, lit

import corpus_pipeline
from horma.sources.store import TableStore
from tests.llm.corpus import documents, generate_text, with_extra_columns
from tests.support import make_df, sorted_values, values

NOTICE = "All rights are reserved."


def run(spark, folder, rows: list[tuple], labels: list[tuple]) -> dict:
    docs = make_df(spark, "doc_id long, text string, source string", *rows).withColumns(
        {"lang": lit(None).cast("string"), "n_chars": length("text").cast("long")}
    )
    docs = with_extra_columns(docs, "score n_lines kept copies length")
    docs.write.parquet(f"{folder}/documents.parquet")
    make_df(spark, "doc_id long, quality int", *labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    corpus_pipeline.run(spark, str(folder), f"{folder}/out")
    store = TableStore(spark, f"{folder}/out")
    results = {name: store[name] for name, _ in corpus_pipeline.STAGES}
    assert all(df.dtypes == docs.dtypes for df in list(results.values())[:-1])
    return results


def test_each_stage_processes_previous_stage_output(spark, tmp_path, monkeypatch):
    junk = {n: generate_text(n).upper().replace(" ", "!!! ") for n in range(100, 130)}
    texts = {n: generate_text(n) for n in range(60)} | {
        n: f"{generate_text(n)}\n{NOTICE}" for n in (1, 2, 3)
    }
    texts |= {
        60: generate_text(0) + " ka",
        61: None,
        62: "",
        63: generate_text(63, 50_000),
        None: generate_text(64),
    }
    rows = [
        (n, text, ["a", "b", None][(n or 0) % 3]) for n, text in (texts | junk).items()
    ]
    labels = (
        [(n, 1) for n in range(60)] + [(n, 0) for n in junk] + [(61, None), (None, 0)]
    )
    results = run(spark, tmp_path, [*rows, rows[5]], labels)

    assert sorted_values(results["quality"], "doc_id") == [
        None,
        *sorted([5, *range(64)]),
    ]
    with_notice = results["line_dedup"].where(col("text").contains(NOTICE))
    assert values(with_notice, "doc_id") == [3]
    assert results["line_dedup"].where("n_chars <=> length(text)").count() == 66
    assert sorted_values(results["near_dedup"], "doc_id") == [
        None,
        *range(60),
        61,
        62,
        63,
    ]

    # The long document makes source "a" so large that the other two hit the upsampling cap.
    copies = Counter(values(results["mix"], "doc_id"))
    assert {copies[n] for n in range(1, 63) if n % 3} == {3}
    assert {copies[n] for n in range(0, 60, 3)} <= {0, 1}
    assert Counter(values(results["pack"].where("start = 0"), "doc_id")) == copies

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, pytest.fail) for name in results]
    )
    resumed = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    assert resumed.count() == results["pack"].count()


def test_resumes_after_failed_write_and_restarts_on_new_input(
    spark, tmp_path, monkeypatch
):
    folder = str(tmp_path)
    output = f"{tmp_path}/out"
    calls = []

    def make_stage(name: str, text_expr: str) -> tuple:
        def apply(spark, docs, folder):
            calls.append(name)
            return docs.withColumn("text", expr(text_expr))

        return name, apply

    def run_pipeline(second_expr: str) -> list:
        stages = [make_stage("first", "text || '1'"), make_stage("second", second_expr)]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return sorted_values(corpus_pipeline.run(spark, folder, output), "text")

    documents(spark, (1, "a"), (2, "b")).write.parquet(f"{folder}/documents.parquet")
    make_df(spark, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    with pytest.raises(Exception, match="disk full"):
        run_pipeline("if(doc_id = 2, raise_error('disk full'), text)")
    assert run_pipeline("text || '2'") == ["a12", "b12"] and calls == [
        "first",
        "second",
        "second",
    ]

    documents(spark, (3, "c")).write.parquet(
        f"{folder}/documents.parquet", mode="append"
    )
    assert run_pipeline("text || '2'") == ["a12", "b12", "c12"]


def test_no_documents(spark, tmp_path):
    assert all(df.isEmpty() for df in run(spark, tmp_path, [], []).values())
