import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.samples import create_df, collect_sorted_rows
from tillslip.llm.storage import list_files
from tillslip.llm.token_counts import count_tokens

SEPARATOR = 0x0101


def collect_token_counts(files_df, **options):
    return collect_sorted_rows(
        count_tokens(files_df, SEPARATOR, **options).withColumn(
            "path", F.substring_index("path", "/", -1)
        )
    )


@pytest.mark.parametrize(
    "dtype, block_tokens", [("<u2", 1), ("<u2", 7), (">u4", 64), ("<u2", 1 << 20)]
)
def test_counts_document_tokens_across_block_boundaries(
    chopped, tmp_path, dtype, block_tokens
):
    rng, expected = random.Random(block_tokens), []
    for name, tail_length in [("a 100%.bin", 0), ("b.bin", 150)]:
        tokens = []
        for doc_index in range(30):
            length = rng.choice([0, 0, 1, 6, 7, 8, 200])
            expected.append((name, doc_index, len(tokens), length, True))
            # When adjacent, these two tokens form the separator's byte sequence at an unaligned offset.
            tokens += [*rng.choices([0x0100, 0x0001], k=length), SEPARATOR]
        if tail_length:
            expected.append((name, 30, len(tokens), tail_length, False))
        np.array(tokens + [5] * tail_length, dtype).tofile(tmp_path / name)
    assert (
        collect_token_counts(
            list_files(chopped, str(tmp_path)), dtype=dtype, block_tokens=block_tokens
        )
        == expected
    )


def test_handles_empty_truncated_and_duplicate_files(spark, tmp_path):
    for name, data in {
        "empty": b"",
        "half": b"\x01",
        "cut": b"\x09\x00\x01\x01\x09\x00\x01",
    }.items():
        (tmp_path / name).write_bytes(data)
    files_df = list_files(spark, str(tmp_path))
    nulls_df = create_df(
        spark, [(None, 8), ("unknown", None)], "path string, length bigint"
    )
    listing_df = (
        files_df.union(files_df)
        .union(nulls_df)
        .withColumns({"block": F.lit("x"), "n_tokens": F.lit(-1)})
    )
    assert collect_token_counts(listing_df) == [
        ("cut", 0, 0, 1, True),
        ("cut", 1, 2, 1, False),
    ]
    assert collect_token_counts(files_df.limit(0)) == []


def test_rejects_separator_outside_dtype_range(spark, tmp_path):
    with pytest.raises(ValueError, match="cannot hold"):
        count_tokens(list_files(spark, str(tmp_path)), 100_257)
