"""Small made-up documents for the corpus tests, odd ones included."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size int, component string"


def words(rng: random.Random, n: int, vocabulary: int = 400) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}x" for _ in range(n)]


def corpus(seed: int = 1) -> list[tuple]:
    """Distinct texts, copies, near copies, shared passages, nulls, blanks, repeated rows and one long text."""
    rng = random.Random(seed)
    texts = [" ".join(words(rng, rng.randrange(20, 120))) for _ in range(30)]
    for base in texts[:6]:
        texts += [base, base.upper()]
        changed = base.split()
        changed[len(changed) // 2] = "changed"
        texts.append(" ".join(changed))
    passage = " ".join(words(rng, 60))
    texts += [f"{' '.join(words(rng, 30))} {passage} {' '.join(words(rng, 25))}" for _ in range(4)]
    texts += [None, "", " \n\t", "one", "one", "two words", "é" * 80, "é" * 80 + "x", "ab" * 200, " ".join(words(rng, 9000))]
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or ""), i, "kept") for i, t in enumerate(texts)]
    return rows + [rows[3], rows[3], (None, texts[0], None, None, None, None, None), (None, None, None, None, None, None, None)]
