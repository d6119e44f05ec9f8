"""Shared lines, exact copies and near copies, against brute force."""

import hashlib
import random
from collections import Counter

import numpy as np

from tagloom.llm import exact, lines, simhash

EMPTY = hashlib.sha256(b"").hexdigest()


def test_shared_lines_go_everywhere(documents):
    rows = [(i, f"own {i}\n  Menu | HOME\t\nown {i}\n\nmenu | home") for i in range(12)]
    rows += [(20 + i, f"rare\nÄ{i}") for i in range(9)] + [(40, None), (41, ""), (None, "x\nMENU | home"), (0, rows[0][1])]
    got = Counter(map(tuple, lines.line_report(documents(rows), filter_bits=1 << 20).collect()))
    want = Counter((i, 5, 2, f"own {i}\nown {i}\n") for i in [*range(12), 0])
    want += Counter((20 + i, 2, 0, f"rare\nÄ{i}") for i in range(9))
    want += Counter([(40, 1, 0, ""), (41, 1, 0, ""), (None, 2, 1, "x")])
    assert got == want
    assert lines.line_report(documents([])).count() == 0


def test_first_copy_of_a_line_can_stay(documents):
    rows = [(i, "same\nsame\nlast") for i in range(3)]
    out = lines.drop_repeated_lines(documents(rows), min_docs=2, keep_first=True)
    assert out.columns == documents([]).columns
    assert {r.doc_id: r.text for r in out.collect()} == {0: "same\nlast", 1: "", 2: ""}


def test_full_filter_changes_nothing(documents, monkeypatch):
    # Every line is suspected, as with far more lines than the filter has room for.
    full = np.full((1, lines.SLICE_BITS // 8), 255, np.uint8)
    monkeypatch.setattr(lines, "repeat_filter", lambda *_: full)
    rng = random.Random(2)
    rows = [(i, "\n".join(str(rng.randint(0, 400)) for _ in range(40))) for i in range(60)]
    seen = Counter(line for _, text in rows for line in set(text.split("\n")))
    got = {r.doc_id: r.text for r in lines.line_report(documents(rows)).collect()}
    assert got == {i: "\n".join(x for x in text.split("\n") if seen[x] < 10) for i, text in rows}


def test_equal_texts_form_groups(documents):
    rng = random.Random(4)
    long_text = "".join(rng.choices("abc é\n", k=60_000))
    rows = [(1, long_text), (2, long_text), (3, long_text + "."), (4, "." + long_text), (5, None), (6, ""),
            (7, "a"), (None, "a"), (8, "A"), (7, "a")]
    got = Counter(map(tuple, exact.copies(documents(rows)).collect()))

    def row(i, keep, size, text):
        return i, keep, size, i == keep, hashlib.sha256(text.encode()).hexdigest()

    assert got == Counter([
        row(1, 2, 2, long_text), row(2, 2, 2, long_text), row(3, 3, 1, long_text + "."),
        row(4, 4, 1, "." + long_text), (5, 6, 2, False, EMPTY), (6, 6, 2, True, EMPTY),
        row(7, 7, 3, "a"), row(7, 7, 3, "a"), row(None, 7, 3, "a"), row(8, 8, 1, "A")])
    assert exact.copies(documents([])).count() == 0


def test_an_insertion_moves_few_cuts():
    data = random.Random(6).randbytes(200_000)
    parts = [{x[a:b] for a, b in zip([0, *ends], ends, strict=False)}
             for x in (data, b"new " + data) for ends in [exact.cuts(x)]]
    assert len(parts[0] & parts[1]) >= len(parts[0]) - 2
    assert exact.cuts(b"") == [0] and exact.cuts(bytes(100_000))[-1] == 100_000


def test_components_match_brute_force(documents):
    rng = random.Random(8)
    base = [rng.choice(["red", "Green", "blue", "cyan", "pink", "grey"]) + str(rng.randint(0, 30)) for _ in range(400)]
    rows = [(100 + i, " ".join(rng.choice(base) for _ in range(50))) for i in range(40)]
    for i in range(60):
        words = list(base)
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(len(words))] = "changed"
        rows.append((i, " ".join(words)))
    rows += [(200, None), (201, " \n"), (202, "two words"), (203, "TWO  words"), (0, rows[0][1])]
    got = simhash.near_groups(documents(rows)).collect()
    prints = {simhash.fingerprint((text or "").encode()) for _, text in rows}
    leader = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= 4 and leader[b] < leader[a]:
                    leader[a], changed = leader[b], True
    smallest = {}
    for i, text in rows:
        top = leader[simhash.fingerprint((text or "").encode())]
        smallest[top] = min(i, smallest.get(top, i))
    want = Counter((i, smallest[leader[simhash.fingerprint((text or "").encode())]]) for i, text in rows)
    assert Counter((r.doc_id, r.component_id) for r in got) == want
    kept = simhash.drop_near_copies(documents(rows))
    assert {r.doc_id for r in kept.collect()} == set(smallest.values())
    assert simhash.near_groups(documents([])).count() == 0


def test_one_row_of_repeated_documents_stays(documents):
    rng = random.Random(9)
    one, other, near = (" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=400)) for _ in range(3))
    rows = [(1, one)] * 3 + [(1, other)] + [(2, near), (3, near), (3, near)] + [(None, "no id at all")] * 2
    kept = simhash.drop_near_copies(documents(rows))
    assert kept.columns == documents([]).columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(
        [(1, one), (1, other), (2, near), (None, "no id at all")])
    assert simhash.drop_near_copies(documents([])).count() == 0
