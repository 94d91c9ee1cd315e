import base64
import hashlib
import os
import random
import struct
from pathlib import Path

import pytest
import tiktoken

from tests.llm.texts import DOCS_SCHEMA, random_text
from tests.support import assert_rows_equal, connect_duckdb, get_physical_plan
from tidestar.llm import jobs
from tidestar.llm.byte_bpe import PRE_TOKEN_PATTERN, ByteBpe

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def expected_ids():
    lines = Path(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE).read_bytes().splitlines()
    entries = map(bytes.split, lines)
    return make_reference_encoder(
        {base64.b64decode(token): int(rank) for token, rank in entries}
    )


def test_encoding_matches_tiktoken_and_round_trips(spark, frame, expected_ids):
    rng = random.Random(0)
    code_points = [*range(0xD800), *range(0xE000, 0x40000)]
    texts = [
        *(None, "", " ", "twice", "twice", "<unk> <s> <|endoftext|> ▁"),
        "I'll  say\r\n\n  it's 1,5 ",
        *(
            "\0\x1c\x85\xa0 x",
            "汉字とカナ 👩‍👩‍👧 Āā",
            "a" * 5000,
            "ab" * 5000,
            random_text(200_000, 1),
        ),
        *(
            "".join(
                chr(code_point) + "'s" for code_point in rng.sample(code_points, 2000)
            )
            for _ in range(10)
        ),
    ]
    tokenizer = jobs.default_tokenizer(spark)
    encoded_df = tokenizer.encode(frame(DOCS_SCHEMA, *enumerate(texts)))
    assert "Exchange" not in get_physical_plan(encoded_df)
    rows = (
        encoded_df.withColumn("decoded", tokenizer.decode("token_ids"))
        .toArrow()
        .to_pylist()
    )
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert (
            row["token_ids"] == expected_ids(text) and row["decoded"] == text.encode()
        )
        assert row["n_tokens"] == len(row["token_ids"])


def test_job_digests_match_tiktoken_on_supplied_documents(
    spark, data_root, expected_ids
):
    def build_expected_row(doc_id, text):
        token_ids = expected_ids(text)
        payloads = struct.pack(f"<{len(token_ids)}I", *token_ids), text.encode()
        return (
            doc_id,
            len(token_ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    docs = (
        connect_duckdb(data_root / "sf0.01")
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    result_df = jobs.token_round_trip(spark, str(data_root / "sf0.01"))
    assert_rows_equal(result_df, [build_expected_row(*doc) for doc in docs])


def test_token_unreachable_by_merges_only_matches_whole_pre_token(spark, frame):
    ranks = SINGLE_BYTE_RANKS | {b"xyz": 256, b"aa": 257}
    docs_df = frame("token_ids int, text string, other int", (1, "xyz,xyzw,aaa", None))
    token_ids = make_reference_encoder(ranks)("xyz,xyzw,aaa")
    assert token_ids.count(256) == 1
    assert ByteBpe(spark, ranks).encode(docs_df).collect() == [
        (None, token_ids, len(token_ids))
    ]


def test_handles_null_ids_empty_ids_and_empty_input(spark, frame):
    tokenizer = ByteBpe(spark, SINGLE_BYTE_RANKS)
    rows = [(None, None), ([], b""), ([104, 255], b"h\0\0\0\xff\0\0\0")]
    ids_df = frame("listed array<int>, packed binary", *rows)
    expected = [(None, None), (b"", b""), (b"h\xff", b"h\xff")]
    assert_rows_equal(ids_df.select(*map(tokenizer.decode, ids_df.columns)), expected)
    assert_rows_equal(
        tokenizer.encode(frame(DOCS_SCHEMA)).select(tokenizer.decode("token_ids")), []
    )


@pytest.mark.parametrize("ranks", [{b"a": 0}, SINGLE_BYTE_RANKS | {b"ab": 300}])
def test_rejects_incomplete_vocabulary(spark, ranks):
    with pytest.raises(ValueError, match="rank"):
        ByteBpe(spark, ranks)
