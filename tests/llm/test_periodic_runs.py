import hashlib
import random
import re

import numpy as np
import pytest

from tests.llm.conftest import ROWS
from tidewater.llm import periodic_runs
from tidewater.llm.hashing import mix


def every_run(words):
    """(start, end, period) of all runs, by comparing the words at every distance."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(12, 2 * q) and j > i:
                found.setdefault((i, j + q), q)
            i = max(j, i + 1)
    return sorted(((s, e, q) for (s, e), q in found.items()), key=lambda r: (r[0], r[2]))


def _fibonacci(draw):
    a, b = [0], [0, 1]
    while len(b) < 300:
        a, b = b, b + a
    return b


def _nested(draw):
    """Repeats of repeats, with one odd word at the seams."""
    words = [0, 1] * draw.randrange(1, 60) + [0]
    return words * draw.randrange(1, 4) + [2] + words * 2


def _copied(draw):
    words = [draw.randrange(40) for _ in range(150)]
    for _ in range(3):
        at = draw.randrange(len(words))
        words[at:at] = words[max(0, at - draw.randrange(80)):at] * draw.randrange(1, 3)
    return words


@pytest.mark.parametrize("make", [
    _fibonacci, _nested, _copied, lambda draw: [draw.randrange(2) for _ in range(200)],
    lambda draw: [draw.randrange(3) for _ in range(draw.randrange(1, 70))] * draw.randrange(1, 9)])
def test_all_runs_are_found(make):
    draw = random.Random(11)
    for _ in range(60):
        words = make(draw)
        hashes = mix(np.array(words, np.uint64) + np.uint64(77))
        assert [tuple(r) for r in periodic_runs.find_runs(hashes).tolist()] == every_run(words)


def test_documents_keep_the_first_period(spark, docs):
    odd = [(20, "a b c " * 7 + "tail"), (None, "x y\t\n" * 9), (21, "one " * 11), (22, "né à " * 40)]
    more = spark.createDataFrame(odd, "doc_id long, text string")
    every = docs.unionByName(more, allowMissingColumns=True)
    got = {r.doc_id: r for r in periodic_runs.collapse_runs(every, "row").collect()}
    digests = {r.doc_id: r for r in periodic_runs.run_report(every).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for i, text, *_ in [*ROWS, *odd]:
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        runs = every_run(words)
        dropped = {k for s, e, q in runs for k in range(s + q, e)}
        kept = " ".join(w for k, w in enumerate(words) if k not in dropped)
        assert [tuple(r) for r in got[i].runs] == [(s, e - s, q) for s, e, q in runs]
        assert (got[i].collapsed, got[i].row) == (kept, None if (i or 99) >= 20 else "kept")
        d = digests[i]
        assert d.runs_sha256 == sha("".join(f"{s},{e - s},{q}\n" for s, e, q in runs))
        assert (d.n_runs, d.collapsed_sha256) == (len(runs), sha(kept))
        if runs:
            s, e, q = max(runs, key=lambda r: (r[1] - r[0], -r[0], -r[2]))
            assert (d.start, d.length, d.period, d.exponent_milli) == (s, e - s, q,
                                                                       1000 * (e - s) // q)
        else:
            assert (d.start, d.length, d.period, d.exponent_milli) == (None,) * 4


def test_no_documents(empty):
    assert periodic_runs.run_report(empty).count() == 0
