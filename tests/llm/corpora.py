"""Small synthetic corpora for tests."""

from random import Random

from pyspark.sql import functions as F

DOCS_SCHEMA = "doc_id long, text string"

_SYLLABLES = {
    "en": "the and ing ion wh sh ly ed ou ea th er".split(),
    "de": "sch ung keit ein der ü ß ch ie ver ä tz".split(),
    "es": "ción os as ñ ll que ado rr í ue ja ez".split(),
    "ru": "ст но то на ен ов ни ра во ко ы я".split(),
}

# Column names that the operators use internally.
_CONFLICTING_COLUMN_NAMES = (
    "variant key row range kept content items item ids fingerprint matches host path rule verdict language start "
    "n_bytes n_tokens keep_id position rank group leader docs keys _salt"
).split()


def with_conflicting_columns(df):
    return df.withColumns(dict.fromkeys(_CONFLICTING_COLUMN_NAMES, F.lit("mine")))


def words(rng: Random, count: int, language: str = "en") -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def prose(rng: Random, sentence_count: int, language: str = "en") -> str:
    sentences = (
        " ".join(words(rng, rng.randint(2, 14), language)).capitalize()
        for _ in range(sentence_count)
    )
    return "".join(
        sentence + rng.choice([". ", ". ", "? ", '!" ', ".\n"])
        for sentence in sentences
    ).rstrip()


def make_edge_case_documents() -> list[tuple]:
    """Build documents covering nulls, blanks, duplicate ids, rows and texts, extreme ids, shared passages, and unusual or very long texts."""
    rng = Random(1)
    original_text, shared_passage, duplicate_text, long_text = (
        prose(rng, count) for count in (40, 7, 6, 2500)
    )
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f"),
        (None, None),
        (None, original_text),
        (None, prose(rng, 5)),
        (4, "word"),
        (20, original_text),
        (21, original_text),
        (22, original_text.replace(" ", "  ", 3)),
        (23, original_text.upper()),
        (24, f"{original_text} More."),
        (-(2**63), f"{prose(rng, 3)} {shared_passage} {prose(rng, 2)}"),
        (2**63 - 1, f"{shared_passage}\n{prose(rng, 4)}\n{shared_passage}"),
        (30, duplicate_text),
        (30, duplicate_text),
        (30, prose(rng, 6)),
        (31, duplicate_text),
        (31, duplicate_text),
        (40, long_text),
        (41, long_text[60_000:100_000]),
        (42, "a" * 70_000),
        (43, "a" * 500 + "ab" * 400),
        (49, "Ünïcödé ▁ 東京は日本の首都です。 🙂🙂 ½ İß"),
        (50, " \0 <s> <|endoftext|> don't x\xa0y\x1c\x85  \n\n  end "),
        (51, "東京は日本の首都です。" * 30),
        (52, "京都と東京は日本の首都です。" + "東京は日本の首都です。" * 3 + "東北"),
    ]
