"""Spelling variants against a comparison of all pairs of words."""

import random
import re
import zlib
from collections import Counter

from pedalflow.llm.spelling_variants import count_words, group_variants


def plain_words(texts: dict) -> Counter:
    counts = Counter()
    for doc_id, text in texts.items():
        for run in re.findall(r"[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            if h % 97 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            counts[run] += 1
    return Counter({w: n for w, n in counts.items() if len(w) >= 5 and n >= 3})


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(counts: Counter) -> set:
    rows, forms = {}, {}
    for word, n in counts.items():
        others = [o for o in counts if near(word, o)]
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        forms[word] = best if best is not None and counts[best] >= 2 * n else None
        rows[word] = (n, len(others))
    out = set()
    for word, (n, n_near) in rows.items():
        root = word
        while forms[root]:
            root = forms[root]
        out.add((word, forms[word], root, n, n_near, counts[forms[word]] if forms[word] else None))
    return out


def test_variants_equal_all_pairs(spark):
    rng = random.Random(4)
    base = ["".join(rng.choice("abÀé") for _ in range(rng.randint(4, 7))) for _ in range(60)]
    base += ["aaaaa", "aaaaaa", "aaaaaaa", "ababab", "bababa", "ÿÿÿÿÿ×", "Straße"]
    texts = {i: ", ".join(rng.choice(base) for _ in range(int(rng.paretovariate(0.7)) % 200 + 20)) for i in range(120)}
    texts |= {900: None, 901: "", 902: " 12 $ ", 903: "Lorem LOREM lorem" * 4000, 904: "a" * 300_000, 905: ("x" * 3000 + " ") * 3, 906: ("x" * 2999 + " ") * 9}
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], "doc_id long, text string, word string, n int")
    words = count_words(df.repartition(3)).checkpoint()
    counts = plain_words(texts)
    assert {r.word: r.n for r in words.collect()} == dict(counts)
    got = group_variants(words).collect()
    assert len(got) == len(counts) and {tuple(r) for r in got} == plain_variants(counts)


def test_chains_lead_to_the_last_form(spark):
    chain = [("aaaaa", 3), ("aaaab", 6), ("aaabb", 12), ("aabbb", 24), ("abbbb", 48), ("bbbbb", 96), ("bbbbbc", 192), ("other", 5)]
    rows = group_variants(spark.createDataFrame(chain, "word string, n long")).collect()
    assert {r.word: r.root for r in rows} == {w: "other" if w == "other" else "bbbbbc" for w, _ in chain}


def test_no_words(spark):
    assert group_variants(count_words(spark.createDataFrame([], "doc_id long, text string"))).isEmpty()
