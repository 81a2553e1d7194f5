import pickle
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    export_folder,
    read_exported_table,
    generate_text,
)
from viewledger.llm.queries import VOCABULARY, token_file_index
from viewledger.llm.token_files import (
    CorruptTokenFileError,
    TokenFile,
    read_token_files,
    write_token_files,
)
from viewledger.llm.tokens import Encoder, get_tokenizer_path

TEXTS = [*EDGE_CASE_TEXTS, *(generate_text(n, 50) for n in range(30))]
IDS = [(n * 37) % 101 - 20 for n in range(len(TEXTS))]
FRAGMENTS = [
    *"aZ'.,!=_#|< \n\t\u0301\u0338éΣ7\x1c",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path(VOCABULARY))


@pytest.fixture(scope="module")
def encoder():
    return Encoder(get_tokenizer_path(VOCABULARY), 1)


@pytest.fixture(scope="module")
def expected(tokenizer):
    return {
        doc_id: expected_token_ids(tokenizer, text)
        for doc_id, text in sorted(zip(IDS, TEXTS))
    }


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tokens") / "with space"
    docs = documents(
        spark, [*TEXTS, TEXTS[-1], "no id"], [*IDS, IDS[-1], None], part="a", frame="b"
    )
    write_token_files(
        docs,
        str(folder),
        Encoder(get_tokenizer_path(VOCABULARY), 1),
        documents_per_file=10,
    )
    return folder


def expected_token_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text()))
def test_cached_word_encoding_matches_full_text_tokenization(tokenizer, encoder, texts):
    encoded = encoder.encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in encoded] == [
        expected_token_ids(tokenizer, text) for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(tokenizer):
    text = f"{generate_text(1, 400).title()} é, É. {generate_text(1, 400)}"
    small_cache_encoder = Encoder(
        get_tokenizer_path(VOCABULARY), 1, remembered_words=20
    )
    assert small_cache_encoder.encode(
        pa.array([text])
    ).values.tolist() == expected_token_ids(tokenizer, text)


def test_pickled_encoder_excludes_cache(tokenizer, encoder):
    encoder.encode(pa.array([generate_text(2, 1000)]))
    pickled = pickle.dumps(encoder)
    assert (
        len(pickled)
        < len(pickle.dumps(Encoder(get_tokenizer_path(VOCABULARY), 1))) + 1000
    )
    assert pickle.loads(pickled).encode(
        pa.array(["So, é."])
    ).values.tolist() == expected_token_ids(tokenizer, "So, é.")


def test_unicode_letter_encoding_matches_tokenizer(tokenizer, encoder):
    letters = [
        chr(code)
        for code in (*range(0x3400), *range(0xA000, 0xAD00), *range(0xF900, 0x20000))
    ]
    letters = list(filter(str.isalpha, letters))
    text = " ".join(
        f"{first}{second}Σ \u1100{second}"
        for first, second in zip(letters, letters[1:])
    )
    assert encoder.encode(pa.array([text])).values.tolist() == expected_token_ids(
        tokenizer, text
    )


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    path = get_tokenizer_path("byte_bpe_50k.json")
    encoded = Encoder(path, 1).encode(pa.array(EDGE_CASE_TEXTS))
    tokenizer = Tokenizer.from_file(path)
    assert [ids.tolist() for ids in encoded] == [
        expected_token_ids(tokenizer, text) for text in EDGE_CASE_TEXTS
    ]
    assert Encoder(path, 70_000).encode(pa.array([""])).values.tolist() == [70_000]


def test_token_files_round_trip_in_doc_id_order(spark, folder, expected):
    rows = collect_by_id(read_token_files(spark, str(folder)))
    start = 0
    assert rows.keys() == expected.keys()
    for doc_id, ids in expected.items():
        assert (
            rows[doc_id]["start"],
            np.frombuffer(rows[doc_id]["ids"], "<u4").tolist(),
        ) == (start, ids)
        start += len(ids)


def test_standard_zstd_decompression_yields_token_ids(folder, expected):
    files = sorted(folder.glob("*.zst"))
    readers = (
        zstandard.ZstdDecompressor().stream_reader(
            file.read_bytes(), read_across_frames=True
        )
        for file in files
    )
    assert len(files) == 4
    assert np.frombuffer(
        b"".join(reader.read() for reader in readers), "<u2"
    ).tolist() == sum(expected.values(), [])


def test_only_requested_documents_are_returned(spark, folder):
    requested_df = documents(
        spark, [""] * 6, [IDS[3], IDS[3], IDS[20], 999, -999, None]
    )
    all_rows = collect_by_id(read_token_files(spark, str(folder)))
    assert collect_by_id(read_token_files(spark, str(folder), requested_df)) == {
        key: all_rows[key] for key in (IDS[3], IDS[20])
    }


def test_corruption_is_detected_and_other_frames_remain_readable(folder, expected):
    content = bytearray(min(folder.glob("*.zst")).read_bytes())
    # Simulate corruption: flip a bit in the first document's frame, then truncate the file.
    content[9] ^= 1
    file = TokenFile(pa.BufferReader(bytes(content)))
    assert file.tokens(1).tolist() == expected[file.doc_ids[1]]
    with pytest.raises(CorruptTokenFileError, match="checksum"):
        file.tokens(0)
    with pytest.raises(CorruptTokenFileError):
        TokenFile(pa.BufferReader(bytes(content[:-3])))


def test_write_rejects_existing_output_even_if_empty(spark, tmp_path, encoder):
    write_token_files(documents(spark, []), str(tmp_path / "none"), encoder)
    assert read_token_files(spark, str(tmp_path / "none")).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ["a"]), str(tmp_path / "none"), encoder)


def test_index_contains_checksum_for_each_document(spark, tokenizer):
    rows = collect_by_id(token_file_index(spark, export_folder("sf0.001")))
    for doc in read_exported_table("documents", "sf0.001"):
        assert rows[doc["doc_id"]]["ids_crc32"] == zlib.crc32(
            np.array(expected_token_ids(tokenizer, doc["text"]), "<u4")
        )
