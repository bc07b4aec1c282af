"""Test that each pipeline stage processes the previous stage's output. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.helpers import arrow_table
from tests.llm.corpora import make_near_duplicate, generate_text

# The trailing columns deliberately conflict with the stages' output column names.
DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint, "
    + ", ".join(
        f"{name} string"
        for name in ("toxic", "is_first", "spans", "others", "contaminated", "copies")
    )
)


@pytest.fixture
def run(spark, tmp_path):
    def run_pipeline(
        texts: list[tuple], toxicity_labels: dict[int, int], benchmark_items: list[str]
    ) -> pa.Table:
        rows = [(doc_id, text, None, None, 0, *["mine"] * 6) for doc_id, text in texts]
        tables = {
            "documents": arrow_table(DOCUMENT_SCHEMA, rows),
            "labels": arrow_table(
                "doc_id bigint, toxic int", list(toxicity_labels.items())
            ),
            "benchmark": arrow_table(
                "item_id bigint, text string", list(enumerate(benchmark_items))
            ),
        }
        for name, rows in tables.items():
            pq.write_table(rows, tmp_path / f"{name}.parquet")
        result = corpus_pipeline.run(spark, str(tmp_path)).toArrow()
        assert result.column_names == [*tables["documents"].column_names, "copy"]
        return result

    return run_pipeline


def test_removes_toxic_duplicate_and_contaminated_text_and_keeps_clean_documents(run):
    rng = random.Random(1)
    texts = {doc_id: generate_text(rng, 120) for doc_id in range(80)}
    toxicity_labels = {doc_id: int(doc_id < 10) for doc_id in range(1, 60)}
    texts |= {doc_id: f"{texts[doc_id]} grobnik zzyxer" for doc_id in range(10)}
    passage = generate_text(rng, 55)
    benchmark_item = generate_text(rng, 20)
    texts |= {
        80: make_near_duplicate(rng, texts[20], 1),
        81: texts[0].removesuffix(
            " grobnik zzyxer"
        ),  # Kept: its toxic near-duplicate is dropped first
        82: f"{generate_text(rng, 90)}<{passage}>",
        83: f"[{passage}]",
        84: f"{generate_text(rng, 60)} {benchmark_item.upper().replace('É', 'é')}",
        85: None,
        None: "",
    }
    result = run(
        [*texts.items(), (30, texts[30])], toxicity_labels, [benchmark_item]
    ).to_pylist()

    expected = {
        doc_id: text
        for doc_id, text in texts.items()
        if doc_id not in (*range(10), 80, 84)
    } | {83: "[]"}
    first_copies = [(row["doc_id"], row["text"]) for row in result if row["copy"] == 0]
    assert len(first_copies) == len(expected) and dict(first_copies) == expected
    assert len(result) == pytest.approx(1.5 * len(expected), rel=0.15)
    assert all(
        row["n_chars"] == len(row["text"]) for row in result if row["text"] is not None
    )
    assert {value for row in result for value in list(row.values())[5:-1]} == {"mine"}


def test_empty_input_returns_no_rows(run):
    assert run([], {}, []).num_rows == 0
