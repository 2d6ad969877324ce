import os
import random
from hashlib import sha256
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows, create_dataframe, collect_rows
from tests.llm.corpora import create_documents_df, edge_case_documents, read_columns
from tillstar.llm.bpe import Encoder, decode, encode, bisect_text, broadcast_tokenizer
from tillstar.llm.queries import TOKENIZER_FILE, token_digests

TOKENIZER_FILES = [TOKENIZER_FILE, "byte_bpe_50k.json"]

# Fragments for generating synthetic texts that are hard to tokenize across chunk boundaries.
FRAGMENTS = [
    *[
        "a",
        "ab",
        "the",
        "International",
        "İΣß",
        "漢字",
        "😀",
        "12",
        "'s",
        "'ll",
        "'",
        "!?",
        "<|endoftext|>",
        "<|end",
    ],
    *[
        " ",
        "  ",
        "\n",
        "\t",
        "\x1f",
        "\0",
        "\N{NO-BREAK SPACE}",
        "\N{IDEOGRAPHIC SPACE}",
    ],
    *[
        "\N{COMBINING ACUTE ACCENT}",
        "\N{COMBINING DOT BELOW}",
        "\N{HANGUL CHOSEONG KIYEOK}",
        "\N{HANGUL JUNGSEONG A}",
    ],
]


def random_fragment_text(seed: int) -> str:
    rng = random.Random(seed)
    fragments = rng.sample(FRAGMENTS, rng.randrange(1, 9))
    return "".join(
        rng.choice(fragments) * rng.choice([1] * 30 + [3, 50, 400])
        for _ in range(rng.randrange(150))
    )


def load_reference_tokenizer(file: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], file)))


def encode_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_query_matches_reference_tokenizer(spark, odd):
    tokenizer = load_reference_tokenizer(TOKENIZER_FILE)
    expected = []
    for doc_id, text in read_columns(odd):
        ids = encode_ids(tokenizer, text)
        digest_inputs = [
            " ".join(map(str, ids)),
            tokenizer.decode(ids, skip_special_tokens=False),
        ]
        expected.append(
            (
                doc_id,
                len(ids),
                *[sha256(part.encode()).hexdigest() for part in digest_inputs],
            )
        )
    assert_same_rows(collect_rows(token_digests(spark, odd)), expected)


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_chunked_round_trip_matches_reference_on_edge_cases(
    spark, many_partitions, file
):
    rows = [
        *edge_case_documents(),
        *[(seed % 20, random_fragment_text(seed % 30)) for seed in range(70)],
    ]
    tokenizer_broadcast = broadcast_tokenizer(spark, file)
    tokenizer = load_reference_tokenizer(file)
    encoded_df = encode(
        create_documents_df(spark, rows), tokenizer_broadcast, piece_length=300
    )
    expected = [(*row, encode_ids(tokenizer, row[1])) for row in rows]
    assert_same_rows(
        collect_rows(
            encoded_df.withColumn("decoded", decode("token_ids", tokenizer_broadcast))
        ),
        [
            (*row, tokenizer.decode(row[2], skip_special_tokens=False))
            for row in expected
        ],
    )


@pytest.mark.parametrize("file", TOKENIZER_FILES)
@pytest.mark.parametrize("piece_length", [50, 333, 1500])
def test_concatenated_chunks_match_full_text_encoding(file, piece_length):
    tokenizer = load_reference_tokenizer(file)
    encoder = Encoder(tokenizer)
    for seed in range(piece_length, piece_length + 60):
        chunks = bisect_text(random_fragment_text(seed), piece_length)
        ids = [
            encoded.values.to_numpy()
            for encoded in encoder.encode_many([chunk.encode() for chunk in chunks])
        ]
        assert encoder.concatenate(chunks, ids).tolist() == encode_ids(
            tokenizer, random_fragment_text(seed)
        ), seed


def test_concatenate_reencodes_only_small_boundary_window(monkeypatch):
    encoder = Encoder(load_reference_tokenizer(TOKENIZER_FILE))
    chunks = bisect_text(
        "".join(random.Random(0).choices("abcdefgh", k=40_000)), 20_000
    )
    ids = list(map(encoder.encode_one, chunks))
    expected_ids = encoder.encode_one("".join(chunks))
    reencoded_lengths = []
    encode_one = encoder.encode_one
    monkeypatch.setattr(
        encoder,
        "encode_one",
        lambda text: reencoded_lengths.append(len(text)) or encode_one(text),
    )
    assert (
        encoder.concatenate(chunks, ids).tolist() == expected_ids.tolist()
        and sum(reencoded_lengths) < 2000
    )


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_decode_preserves_null_and_skips_unknown_ids(spark, file):
    df = create_dataframe(
        spark, [(None,), ([],), ([0, None, -1, 99_999],)], "ids array<int>"
    )
    assert collect_rows(df.select(decode("ids", broadcast_tokenizer(spark, file)))) == [
        (None,),
        ("",),
        ("!",),
    ]
