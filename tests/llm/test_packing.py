import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from dugout.llm.packing import fullest, pack, plan_bins, vocabulary_path, token_pieces


def test_fullest_matches_all_subsets():
    rng = random.Random(5)
    for _ in range(50):
        lengths = [rng.randrange(1, 30) for _ in range(8)]
        room = rng.randrange(1, 60)
        best = max((sum(c) for k in range(9) for c in combinations(lengths, k) if sum(c) <= room), default=0)
        chosen = fullest(Counter(lengths), room)
        assert sum(chosen.elements()) == best
        assert not chosen - Counter(lengths)


def test_plan_places_every_piece_in_few_bins():
    rng = random.Random(6)
    lengths = Counter(rng.randrange(1, 1025) for _ in range(5000))
    plan = plan_bins(lengths, 1024)
    placed = Counter()
    for bins, filling in plan:
        assert sum(filling.elements()) <= 1024
        for n, each in filling.items():
            placed[n] += bins * each
    assert placed == lengths
    least = sum(n * c for n, c in lengths.items()) / 1024
    assert sum(bins for bins, _ in plan) <= 1.01 * least + 1


def test_pieces_hold_the_tokenizer_ids_and_fill_sequences(odd_docs, no_docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # Made-up texts with the mark of a text's end in every place.
    marked = [(100, "<|endoftext|>first"), (101, "a <|endoftext|> b"), (102, "a  last <|endoftext|>"), (103, "<|endoftext|> <|endoftext|>")]
    odd_docs = odd_docs.select("doc_id", "text").union(odd_docs.sparkSession.createDataFrame(marked))
    rows = pack(token_pieces(odd_docs, vocabulary_path(), 64), 64).collect()
    ids = {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2] for r in odd_docs.collect()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        part = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4")
        assert len(part) == r.length <= 64
        assert r.ids_crc32 == zlib.crc32(part.tobytes())
        pieces[r.doc_id].append((r.piece, r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == ids.keys()
    for doc, parts in pieces.items():
        assert sum(n for _, _, n in parts) == len(ids[doc]) * (2 if doc == 7 else 1)
        assert all(n == 64 for piece, _, n in parts if piece)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    assert pack(token_pieces(no_docs, vocabulary_path())).count() == 0
