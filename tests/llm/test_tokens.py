import hashlib
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import jobs, tasks
from tallyhouse.llm.bpe import SPLIT_PATTERN, BytePairTokenizer, TreeCodec, parse_ranks
from tallyhouse.llm.library_encoder import encoder_for
from tallyhouse.llm.token_files import (
    TokenFiles,
    pack_ids,
    unpack_ids,
    write_token_files,
)
from tallyhouse.llm.word_cache import ID_LIST_TYPE, WordCache
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.sources.extracts import read_extract_with_inferred_schema
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_by_key, data_dir, rows, settings

RANKS_FILE = jobs.tokenizer_path(jobs.RANKS_FILE)
TOKENIZER_FILE = jobs.tokenizer_path(jobs.TOKENIZER_FILE)
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}
WHITESPACE_HEAVY_ALPHABET = (
    " \n\t\r'sltda1.é東\x1c\x85\xa0\N{EM SPACE}\N{OGHAM SPACE MARK}"
)

whitespace_heavy_text = st.text(WHITESPACE_HEAVY_ALPHABET, max_size=30)


def build_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def reference_token_ids(
    tokenizer_file: str, texts: list, end_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(t or "", add_special_tokens=False).ids, end_id]
        for t in texts
    ]


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def encode_in_chunks(encode, texts: list[str]) -> list[list[int]]:
    chunks = tasks.iter_text_chunks(pa.array(["skipped", *texts])[1:])
    return [ids for chunk in chunks for ids in encode(chunk).to_pylist()]


@pytest.fixture(scope="module")
def codecs() -> tuple[TreeCodec, tiktoken.Encoding]:
    ranks = parse_ranks(Path(RANKS_FILE).read_bytes())
    return TreeCodec(ranks), build_tiktoken_encoding(ranks)


@example_settings(max_examples=300, deadline=None)
@given(
    st.lists(
        whitespace_heavy_text | st.text(st.characters(exclude_categories=["Cn", "Cs"])),
        min_size=1,
    )
)
def test_encoding_matches_tiktoken_for_arbitrary_text(codecs, texts):
    codec, reference = codecs
    assert encode_in_chunks(codec.encode_all, texts) == list(
        map(reference.encode_ordinary, texts)
    )


@pytest.mark.parametrize("seed", range(20))
def test_codec_join_obeys_monoid_laws_and_matches_tiktoken_for_random_ranks(seed):
    rng = random.Random(seed)
    merged_tokens = {bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)}
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        *rng.sample(sorted(merged_tokens), len(merged_tokens)),
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    codec = TreeCodec(ranks, leaf_bytes=1)
    reference = build_tiktoken_encoding(ranks)
    for _ in range(50):
        parts = [bytes(rng.choices(b"ab", k=rng.randint(2, 25))) for _ in range(3)]
        a, b, c = map(codec.encode_bytes, parts)
        expected = tuple(reference.encode_ordinary(b"".join(parts).decode()))
        assert (
            codec.join(codec.join(a, b), c)
            == codec.join(a, codec.join(b, c))
            == expected
        )
        assert codec.join((), a) == codec.join(a, ()) == a


@pytest.mark.parametrize(
    "unit", ["a", " ", "=-", "東", generate_text(0, 500).replace(" ", "")], ids=len
)
def test_very_long_pretoken_round_trips(codecs, unit):
    codec, reference = codecs
    text = (unit * 100_003)[:100_003]
    ids = list(codec.encode_text(text.encode()))
    assert ids == reference.encode_ordinary(text)
    assert codec.decode_all(pa.array([[], ids])).to_pylist() == [b"", text.encode()]


def test_full_cache_and_small_chunks_do_not_affect_encoding(codecs, monkeypatch):
    codec, reference = codecs
    monkeypatch.setattr(tasks, "CHUNK_BYTES", 700)
    cache = WordCache(
        lambda words: pa.array(map(codec.encode_text, words), ID_LIST_TYPE), 2000
    )
    texts = [generate_text(seed, seed % 5 * 40) for seed in range(40)]
    assert encode_in_chunks(cache.encode, texts) == list(
        map(reference.encode_ordinary, texts)
    )


def test_edge_case_text_column_round_trips(spark, codecs):
    tokenizer = BytePairTokenizer(spark, RANKS_FILE)
    texts = EDGE_CASE_TEXTS * 2
    docs = with_clashing_columns(documents(spark, enumerate(texts)))
    encoded = docs.withColumn("ids", tokenizer.encode("text"))
    assert collect_by_key(
        encoded.withColumn("back", tokenizer.decode("ids")), "doc_id", "ids", "back"
    ) == {
        doc_id: (codecs[1].encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    }
    assert documents(spark, []).select(tokenizer.round_trip("text")).collect() == []


def test_invalid_token_ids_decode_to_null(spark):
    records = enumerate([None, [64, None], [64, -1], [10**6], [], [64]])
    df = create_literal_df(spark, records, "number int, ids array<int>")
    decoded = df.select("number", BytePairTokenizer(spark, RANKS_FILE).decode("ids"))
    assert [text for _, text in rows(decoded)] == [None, None, None, None, b"", b"a"]


def test_bpe_round_trip_job_digests_match_tiktoken(spark, codecs):
    docs = rows(
        read_extract_with_inferred_schema(spark, data_dir("sf0.01"), "documents"),
        "doc_id",
        "text",
    )
    expected = []
    for doc_id, text in docs:
        ids = codecs[1].encode_ordinary(text)
        digests = (
            hashlib.sha256(s.encode()).hexdigest()
            for s in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert rows(jobs.bpe_round_trip(spark, data_dir("sf0.01"))) == expected


def test_batched_word_encoding_matches_full_text_encoding():
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(WHITESPACE_HEAVY_ALPHABET, k=rng.randrange(40)))
        for _ in range(5000)
    ]
    encode = encoder_for(Path(TOKENIZER_FILE).read_text(encoding="utf-8"))
    expected = [ids[:-1] for ids in reference_token_ids(TOKENIZER_FILE, texts, 0)]
    assert (
        encode_in_chunks(encode, texts) == encode_in_chunks(encode, texts) == expected
    )


def test_ids_are_packed_least_significant_bit_first():
    assert pack_ids(np.array([0b101, 0b011, 0b110]), 3) == bytes([0b10_011_101, 0b1])


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 31, 32])
def test_packed_id_slices_round_trip(bits):
    ids = np.random.default_rng(bits).integers(2**bits, size=70_001)
    packed = pack_ids(ids, bits)
    assert len(packed) == -(-len(ids) * bits // 8)
    for start, stop in [(0, 70_001), (3, 4), (65_531, 70_001), (9, 9)]:
        assert (unpack_ids(packed, bits, start, stop) == ids[start:stop]).all()


@pytest.mark.parametrize(
    ("name", "end_id", "bits"),
    [(jobs.TOKENIZER_FILE, 0, 16), ("word_bpe_49k.json", 70_000, 17)],
)
def test_edge_case_documents_are_stored_in_order_with_random_access(
    spark, tmp_path, name, end_id, bits
):
    records = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS, start=-3),
        *[(40, "a copy")] * 30,
    ]
    docs = with_clashing_columns(documents(spark, records[::-1]))
    path = str(tmp_path / "tokens")
    with settings(spark, NO_COALESCE_CONF):
        write_token_files(docs, path, jobs.tokenizer_path(name), end_id, block_ids=16)
    token_files = TokenFiles(spark, path)
    assert token_files.manifest.bits == bits
    assert len(token_files.manifest.part_starts) > 3

    id_lists = reference_token_ids(
        jobs.tokenizer_path(name), [text for _, text in records], end_id
    )
    offsets = accumulate(map(len, id_lists), initial=0)
    expected = [
        (start, doc_id, len(ids), as_bytes(ids))
        for start, (doc_id, _), ids in zip(offsets, records, id_lists, strict=False)
    ]
    assert (
        rows(token_files.documents(), "start", "doc_id", "n_tokens", "ids") == expected
    )
    assert (
        rows(token_files.documents((2, 4)), "start", "doc_id", "n_tokens", "ids")
        == expected[6:9]
    )
    token_stream = [token for ids in id_lists for token in ids]
    for start, stop in [
        (0, 1),
        (17, 1500),
        (len(token_stream) - 5, len(token_stream) + 9),
    ]:
        span_rows = rows(token_files.span(start, stop))
        assert b"".join(ids for _, ids in span_rows) == as_bytes(
            token_stream[start:stop]
        )


def test_empty_corpus_writes_valid_empty_token_files(spark, tmp_path):
    token_files = write_token_files(
        documents(spark, []), str(tmp_path / "tokens"), TOKENIZER_FILE, 0
    )
    assert token_files.documents().count() == token_files.span(0, 10).count() == 0


def test_packed_token_ids_job_round_trips_with_two_bytes_per_id(spark, tmp_path):
    docs = rows(
        read_extract_with_inferred_schema(spark, data_dir("sf0.01"), "documents"),
        "doc_id",
        "text",
    )
    id_lists = reference_token_ids(TOKENIZER_FILE, [text for _, text in docs], 0)
    offsets = list(accumulate(map(len, id_lists), initial=0))
    with settings(spark, NO_COALESCE_CONF):
        result = jobs.packed_token_ids(
            spark, data_dir("sf0.01"), str(tmp_path / "tokens")
        )
    assert rows(result) == [
        (doc_id, start, len(ids), zlib.crc32(as_bytes(ids)))
        for (doc_id, _), start, ids in zip(docs, offsets, id_lists, strict=False)
    ]
    packed = pq.read_table(tmp_path / "tokens/blocks")["packed"].to_pylist()
    assert sum(map(len, packed)) == 2 * offsets[-1]
