"""Very long runs of one kind of character, made up for the tests."""

import os

import pytest

from shoppulse.llm.byte_bpe import LONG_GAP, encode, load_encoding


@pytest.fixture(scope="module")
def encoding():
    return load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.mark.parametrize("run", [" ", "\n", "\r\n", "　", "x", "#", "7", "é"])
@pytest.mark.parametrize("end", ["", "word", " \tword", "\n!"])
def test_long_runs_get_the_library_ids(encoding, run, end):
    text = f"The start{run * 20_000}{end}"
    assert encode(text, encoding).tolist() == encoding.encode_ordinary(text)
    assert bool(LONG_GAP.search(text)) == run.isspace()


@pytest.mark.parametrize("run", [" ", "\n", "x", "#"])
def test_runs_of_millions_decode_again(encoding, run):
    text = f"The start{run * 3_000_000}and end{run * 3_000_000}"
    assert encoding.decode_bytes(encode(text, encoding)) == text.encode()
