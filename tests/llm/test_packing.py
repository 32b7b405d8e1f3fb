import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from sponsorlab.llm import packing
from tests.llm.conftest import prose


def test_pieces_go_where_they_fit_best():
    rng = random.Random(4)
    sizes = np.array([rng.randrange(1, 65) for _ in range(700)])
    rooms, expected = [], 0
    for size in sorted(sizes.tolist(), reverse=True):
        fitting = [i for i, room in enumerate(rooms) if room >= size]
        if fitting:
            rooms[min(fitting, key=rooms.__getitem__)] -= size
        else:
            rooms.append(64 - size)
    rows = packing.best_fit(sizes, 64)
    assert sorted(i for row in rows for i in row) == list(range(700))
    assert sorted(64 - sizes[row].sum() for row in rows) == sorted(rooms)


def test_round_trip(make_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = [None, "", " ", "one", *(prose(n, 3 + 17 * n) for n in range(20)), prose(50, 3000), "one",
             "It's <|endoftext|> don't! It's. Oak, OAK. oak.. 7. a<|ENDOFTEXT|> Été, e\u0301t\u00e9 \u0301a ΣΑΣ \u00a012,5\u3000x 'S" + chr(7)]
    pieces = defaultdict(dict)
    for r in packing.packed_sequences(make_docs(texts), path, length=256).collect():
        tokens, positions = np.frombuffer(r.tokens, "<u2"), np.frombuffer(r.positions, "<u4")
        assert len(tokens) == len(positions) == 256 and r.segment_ends[0] == 0
        for doc, offset, a, b in zip(r.doc_ids, r.doc_offsets, r.segment_ends, r.segment_ends[1:]):
            pieces[doc][offset] = tokens[a:b].tolist()
            assert positions[a:b].tolist() == list(range(b - a)) and b > a
    for i, text in enumerate(texts):
        joined = [t for _, piece in sorted(pieces[i].items()) for t in piece]
        assert joined == library.encode(text or "", add_special_tokens=False).ids


def test_empty_table(make_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert packing.packed_sequences(make_docs([]), path).collect() == []
