"""Token ids equal the library's own, and rare words take little memory."""

import struct

from memberstar.llm.tokens import TextEncoder, default_tokenizer_file, read_tokenizer


def test_words_with_marks_after_them():
    encoder = TextEncoder(read_tokenizer(default_tokenizer_file()), cached_pieces=8)
    # made up for the test
    text = "So, the élan, (of) ersh$$$ ersh$$$ don't. it's, 'quoted', a1, x.\nThen ... $5! größer?! ersh, the, the, end"
    for _ in range(2):
        ids = encoder.encode(text)
        assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_a_new_word_is_kept_without_the_marks_after_it():
    encoder = TextEncoder(read_tokenizer(default_tokenizer_file()))
    encoder.encode("an ershonand, once")
    assert "ershonand" in encoder and "ershonand," not in encoder
    encoder.encode("an ershonand, twice")
    assert "ershonand," in encoder
