"""Test that each corpus pipeline stage removes exactly the expected documents."""

import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from innledger.llm.queries import PACKING_VOCABULARY, tokenizer_path
from innledger.sources.workspace import materialize, new_scratch_folder, scratch_scope
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_near_duplicate,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_tuples


def test_stages_drop_expected_documents_and_pack_the_rest(spark):
    rng = random.Random(0)
    texts = {doc_id: generate_text(rng, 150) for doc_id in range(40)} | {
        40: generate_text(rng, 400_000)
    }
    texts |= {
        doc_id: generate_text(rng, 80, ("да", "нет", "мир")) for doc_id in range(50, 70)
    }
    texts |= {100: None, 101: "", 102: "12 34", 103: texts[0].replace(" ", "\n ")}
    # The password is fake test data.
    texts |= {
        104: make_near_duplicate(rng, texts[1], 1),
        105: generate_text(rng, 50) + " password=madeup42",
    }
    rows = [
        (
            doc_id,
            text,
            None if doc_id == 7 else "cc" if 50 <= doc_id < 70 else "aa",
            None,
            len(text or ""),
        )
        for doc_id, text in texts.items()
    ]
    docs = input_df = with_conflicting_columns(
        create_df(spark, rows + rows[2:4], DOCUMENT_SCHEMA)
    )
    remaining_ids = [row[0] for row in rows + rows[2:4]]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.PIPELINE_STAGES, [[100, 101, 102], [2, 3, 103], [104], []]
    ):
        docs = materialize(stage(spark, docs, ""))
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert docs.dtypes == input_df.dtypes
        assert_same_rows(
            docs.select("doc_id", "score"),
            [(doc_id, "mine") for doc_id in remaining_ids],
        )

    texts[105] = texts[105].replace("madeup42", "[REDACTED]")
    assert docs.filter("n_chars <> length(text)").isEmpty()
    tokens = {doc_id: b"" for doc_id in remaining_ids}
    packed = corpus_pipeline.pack_sequences(spark, docs, "")
    for doc_id, _, piece in sorted(
        collect_tuples(packed.select("doc_id", "piece", "tokens"))
    ):
        tokens[doc_id] += piece
    decode = Tokenizer.from_file(tokenizer_path(PACKING_VOCABULARY)).decode
    assert all(
        decode(np.frombuffer(tokens[doc_id], "<u2")[:-1].tolist()) == texts[doc_id]
        for doc_id in remaining_ids
    )


@pytest.mark.parametrize(
    ("rows", "pieces"),
    [([], 0), ([(None,) * 5, (None, "no label", None, None, None)], 1)],
)
def test_handles_empty_and_unlabelled_input_and_cleans_up_intermediates(
    spark, tmp_path, rows, pieces
):
    create_df(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    with scratch_scope(spark):
        assert corpus_pipeline.run(spark, str(tmp_path)).count() == pieces
        assert len(list(Path(new_scratch_folder(spark)).parent.iterdir())) == 1
    assert spark.read.parquet(str(tmp_path / "documents.parquet")).count() == len(rows)
