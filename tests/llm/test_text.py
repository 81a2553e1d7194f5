import pyarrow as pa
import pytest

from viewledger.llm import text


@pytest.mark.parametrize("tail_factor", [text._TAIL_FACTOR, 0])
def test_dictionary_encoding_handles_hash_collisions(monkeypatch, tail_factor):
    monkeypatch.setattr(text, "_TAIL_FACTOR", tail_factor)
    rows = [
        b"a" * length + suffix
        for length in range(20)
        for suffix in (b"", b"\0", b" ", b"b")
    ] * 2
    dictionary, indices = text.dictionary_encode_rows(pa.array(rows))
    assert dictionary.take(indices).to_pylist() == rows
    assert len(dictionary) == len(set(rows))
