"""Small synthetic test corpora generated from random syllables."""

from collections.abc import Iterable
from itertools import accumulate, product
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.frames import make_df

_SYLLABLES = {
    "aa": "ka lo mi nen tu sa ri va jo hel ku pa".split(),
    "bb": "sch ung ver ein tz ber lich ach ge über keit pf".split(),
    "cc": "eau oi qué ment ou ré aux tre ç vi elle on".split(),
    "dd": "да ло ми нет ску за ри ва жо ель ку пя".split(),
}


class TextGenerator:
    """Generates text in a synthetic language with Zipf-distributed word frequencies."""

    def __init__(self, language: str = "aa", seed: int = 0):
        self.random = Random(seed)
        self._words = [
            "".join(syllables)
            for length in (1, 2, 3)
            for syllables in product(_SYLLABLES[language], repeat=length)
        ]
        self._weights = list(
            accumulate(1 / rank for rank in range(1, len(self._words) + 1))
        )

    def words(self, count: int) -> list[str]:
        return self.random.choices(self._words, cum_weights=self._weights, k=count)

    def prose(self, count: int) -> str:
        return " ".join(
            word + self.random.choice([""] * 8 + [",", "."])
            for word in self.words(count)
        ).capitalize()

    def edited(self, text: str, fraction: float) -> str:
        """Return `text` with the given fraction of its words replaced by random words."""
        words = text.split()
        for index in self.random.sample(
            range(len(words)), round(fraction * len(words))
        ):
            words[index] = self.words(1)[0]
        return " ".join(words)


LANGUAGES = list(_SYLLABLES)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 345",
    "ÄÖ ü \U0001f600 \x00",
    "same " * 500,
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of `texts` with sequential `doc_id` values starting at 0."""
    return make_df(spark, "doc_id bigint, text string", enumerate(texts))
