"""End-to-end pipeline tests on a corpus with injected cases. The low-quality texts and credentials are synthetic."""

import random

import pytest

import corpus_pipeline
from siteledger.llm.queries import PACKING_VOCABULARY
from siteledger.llm.tables import read_documents
from tests.llm.brute_force import packed_ids, encode_full_text
from tests.llm.corpus import (
    make_documents_df,
    generate_words,
    generate_text,
    replace_random_words,
    with_conflicting_columns,
    write_documents,
)
from tests.support import get_file_mtimes, read_parquet_rows, tuples

RNG = random.Random(1)
CLEAN_TEXTS = [generate_text(RNG, 200) for _ in range(80)]
UNIQUE_PASSAGES = [generate_text(RNG, 150) for _ in range(4)]
LEAD_IN = f"{generate_text(RNG, 18)} password:"
LETTERS = [(generate_text(RNG, 120), generate_text(RNG, 60)) for _ in range(3)]
INJECTED_TEXTS = {
    "copy": CLEAN_TEXTS[0],
    "near copy": replace_random_words(CLEAN_TEXTS[1], RNG, 2),
    "quotation": f"{UNIQUE_PASSAGES[0]} {' '.join(CLEAN_TEXTS[2].split()[50:110])} {UNIQUE_PASSAGES[1]}",
    "anthology": f"{CLEAN_TEXTS[3]} {CLEAN_TEXTS[4]}",
    "leak": f"{UNIQUE_PASSAGES[2]} password=x7#Kq9!mZ {UNIQUE_PASSAGES[3]}",
    **{
        f"letter {i}": f"{prefix} {LEAD_IN} v{i}#Kq9!mZ{i}x&Tr4^b {suffix}"
        for i, (prefix, suffix) in enumerate(LETTERS)
    },
    "long": generate_text(RNG, 3_000),
    "null": None,
    "empty": "",
    **{f"junk {i}": "!! ".join(generate_words(RNG, 12) * 9).upper() for i in range(12)},
}
DOC_NAMES = [*(f"clean {i}" for i in range(len(CLEAN_TEXTS))), *INJECTED_TEXTS]


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    """Run the pipeline and return the data directory, with the output under `out`."""
    data_dir = tmp_path_factory.mktemp("corpus")
    corpus_pipeline.run(
        spark,
        write_documents(data_dir, [*CLEAN_TEXTS, *INJECTED_TEXTS.values()]),
        f"{data_dir}/out",
    )
    return data_dir


def get_texts_after_stage(data_dir, stage: str) -> dict[str, str]:
    rows = read_parquet_rows(data_dir / "out" / stage)
    assert all(
        list(row) == ["doc_id", "text", "lang", "source", "n_chars"] for row in rows
    )
    assert all(row["n_chars"] == len(row["text"]) for row in rows)
    return {DOC_NAMES[row["doc_id"]]: row["text"] for row in rows}


def test_each_stage_changes_only_its_target_documents(finished):
    expected = {
        name: text
        for name, text in zip(DOC_NAMES, [*CLEAN_TEXTS, *INJECTED_TEXTS.values()])
        if text and "junk" not in name
    }
    assert get_texts_after_stage(finished, "quality_classifier") == expected

    del expected["copy"], expected["near copy"]
    assert get_texts_after_stage(finished, "jaccard_join") == expected

    del expected["anthology"]
    expected["quotation"] = f"{UNIQUE_PASSAGES[0]} {UNIQUE_PASSAGES[1]}"
    # Deduplication removes the lead-in from these, including the keyword that identifies the next value as a password.
    expected |= {f"letter {i}": " [SECRET] ".join(LETTERS[i]) for i in (1, 2)}
    assert get_texts_after_stage(finished, "substring_dedup") == expected

    expected["leak"] = f"{UNIQUE_PASSAGES[2]} password=[SECRET] {UNIQUE_PASSAGES[3]}"
    expected["letter 0"] = f" {LEAD_IN} [SECRET] ".join(LETTERS[0])
    assert get_texts_after_stage(finished, "secret_scan") == expected


def test_packed_chunks_match_tokenized_cleaned_texts(finished):
    reassembled = dict.fromkeys(
        texts := get_texts_after_stage(finished, "secret_scan"), b""
    )
    for chunk in sorted(
        read_parquet_rows(finished / "out/best_fit_packing"),
        key=lambda row: row["piece"],
    ):
        reassembled[DOC_NAMES[chunk["doc_id"]]] += chunk["ids"]
    assert reassembled == {
        name: packed_ids(encode_full_text(text, PACKING_VOCABULARY))
        for name, text in texts.items()
    }


def test_rerun_skips_completed_stages(spark, finished):
    mtimes_before = get_file_mtimes(finished)
    packed_df = corpus_pipeline.run(spark, str(finished), f"{finished}/out")
    assert (
        packed_df.count() == len(read_parquet_rows(finished / "out/best_fit_packing"))
        and get_file_mtimes(finished) == mtimes_before
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_conflicting_columns_and_empty_input(
    spark, tmp_path, name, stage
):
    rows = [
        (1, CLEAN_TEXTS[0]),
        (1, CLEAN_TEXTS[0]),
        (None, CLEAN_TEXTS[1]),
        (2, None),
        (3, ""),
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, rows),
        "kept",
        "n_words",
        "n_removed",
        "repeats",
        "offset",
    )
    result_df = stage(spark, documents_df, str(tmp_path))
    expected_ids = {
        "quality_classifier": [None, 1, 1],
        "jaccard_join": [None, 1, 2, 3],
    }.get(name, [None, 1, 1, 2, 3])
    assert [doc_id for (doc_id,) in tuples(result_df, "doc_id")] == expected_ids
    if name != "best_fit_packing":
        assert result_df.dtypes == documents_df.dtypes and set(
            tuples(result_df)
        ) <= set(tuples(documents_df))
    assert (
        stage(
            spark, read_documents(spark, write_documents(tmp_path, [])), str(tmp_path)
        ).count()
        == 0
    )
