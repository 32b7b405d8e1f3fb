import os
import re
from collections import Counter

import pytest
from tokenizers import Tokenizer

from sponsorlab.llm import repetition, token_counts
from tests.llm.conftest import prose

WORD = r"[^\x20\x09-\x0D]+"
ODD_TEXTS = [None, "", " \n \t", "one", prose(1, 80), prose(2, 30_000), "a b c a b c a b", "x\nx\n x\n\n\nx\r\n",
             "é ü *#* <b>\x0bd\x0ce", "same line here\n" * 40, "\n".join([prose(3, 12)] * 5 + [prose(4, 60)])]


def base_measures(text):
    words = re.findall(WORD, text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_repetition_matches_plain_counts(make_docs):
    rows = {r.doc_id: r for r in repetition.repetition_coverage(make_docs(ODD_TEXTS)).collect()}
    assert len(rows) == len(ODD_TEXTS)
    for i, text in enumerate(ODD_TEXTS):
        r, expected = rows[i], base_measures(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert not (r.kept and r.base_failed)
    assert rows[4].kept and not rows[9].kept


def test_copied_ngrams_count_later_copies_only(make_docs):
    passage, rest = prose(5, 30), prose(6, 40)
    row = repetition.repetition_coverage(make_docs([f"{passage} {rest} {passage}"])).first()
    assert row.copied_10gram_chars == row.copied_5gram_chars == len(passage.replace(" ", ""))
    assert not row.kept  # nearly a third of a short text is a copy
    row = repetition.repetition_coverage(make_docs([f"{passage} {prose(6, 200)} {passage}"])).first()
    assert row.kept


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_every_prefix_has_the_count_of_the_library(make_docs, tokenizer_path):
    texts = [*ODD_TEXTS[:5], *ODD_TEXTS[6:], "it's <|endoftext|>x a<|startoftext|> ΑΣ don't\x0b'll ́b 1234"]
    library = Tokenizer.from_file(tokenizer_path)
    for r in token_counts.prefix_token_counts(make_docs(texts), tokenizer_path).collect():
        data = (texts[r.doc_id] or "").encode()
        assert r.n_bytes == len(data)
        assert r.word_ends == [m.end() for m in re.finditer(rb"[^\x20\x09-\x0D]+", data)]
        assert r.prefix_tokens == [len(library.encode(data[:end].decode(), add_special_tokens=False).ids)
                                   for end in r.word_ends]


def test_budgets_are_looked_up(make_docs, tokenizer_path):
    counts = token_counts.prefix_token_counts(make_docs(ODD_TEXTS), tokenizer_path)
    library = Tokenizer.from_file(tokenizer_path)
    size = lambda data: len(library.encode(data.decode(), add_special_tokens=False).ids)
    for r in counts.select("doc_id", token_counts.total_tokens().alias("n"),
                           token_counts.bytes_within(50).alias("cut")).collect():
        data = (ODD_TEXTS[r.doc_id] or "").encode()
        assert r.n == size(data)
        assert size(data[:r.cut]) <= 50
        longer = re.match(rb"\s*[^\x20\x09-\x0D]+", data[r.cut:])
        assert longer is None or size(data[:r.cut + longer.end()]) > 50


def test_empty_tables(make_docs, tokenizer_path):
    assert repetition.repetition_coverage(make_docs([])).collect() == []
    assert token_counts.prefix_token_counts(make_docs([]), tokenizer_path).collect() == []
