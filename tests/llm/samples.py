"""Small tables of made-up texts, with the odd rows every corpus operator must bear."""

import random

SCHEMA = "doc_id long, text string, source string, id string, n long, start int, kept string"


def made_up_words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdeilmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(n)]


def odd_documents(spark):
    """Copies, near copies, shared passages, nulls, blanks, a very long text, and extra columns whose
    names the operators use themselves."""
    base, passage = made_up_words(1, 120), made_up_words(2, 30)
    texts = [" ".join(base)] * 3 + [None, "", " \t\n", "one", "two words", "Ünïcode ñandú 漢字 \x1c x"]
    for i in range(6):
        near = list(base)
        near[7 * i + 3] = f"edit{i}"
        texts.append(" ".join(near))
    for i in range(5):
        own = made_up_words(10 + i, 60)
        texts.append(" ".join(own[:30] + passage + own[30:]))
    texts += ["again and again " * 40, " ".join(made_up_words(50, 30_000)), "x" * 50_000]
    rows = [(i, t, [None, "a", "b", "ü"][i % 4], "other", None, 1, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def texts_of(docs) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in docs.select("doc_id", "text").collect()}


def results_of(df) -> dict[int, dict]:
    return {r["doc_id"]: r.asDict() for r in df.collect()}
