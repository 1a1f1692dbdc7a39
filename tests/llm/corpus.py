"""Small test corpora. All words, URLs and labels are synthetic."""

import random
from itertools import product

import pyarrow as pa

from tests.build import make_df

# Edge cases that commonly break text operators.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE",
    "Two words",
    "\n\nÉCLAIR éclair e\u0301clair J\u030c İstanbul ΟΔΟΣ\n",
    "no\u00a0break\u2003space\x85next\x1fline \x00 nul",
    "漢字だけの文章で空白はありません🙂🙂",
    "it's (they'll). a). b.'s 3.14, x!? <|endoftext|> end.<|endoftext|>. <|ENDOFTEXT|>",
]


class TextGenerator:
    """Generate text in a synthetic language with Zipf-distributed word frequencies."""

    def __init__(
        self, seed: int = 0, syllables: str = "ka lo mi ne su ta ri po ve du"
    ) -> None:
        self.random = random.Random(seed)
        parts = syllables.split()
        self.vocabulary = [
            "".join(word) for n in (1, 2, 3) for word in product(parts, repeat=n)
        ]
        self._weights = [1 / rank for rank in range(1, len(self.vocabulary) + 1)]

    def words(self, num_words: int) -> list[str]:
        return self.random.choices(self.vocabulary, self._weights, k=num_words)

    def text(self, num_words: int) -> str:
        return " ".join(self.words(num_words))

    def edited(self, text: str, num_edits: int) -> str:
        """Return `text` after `num_edits` random word substitutions, insertions or deletions."""
        words = text.split(" ")
        for _ in range(num_edits):
            pos = self.random.randrange(len(words))
            num_removed, num_added = self.random.choice(
                [(1, 1), (0, 1), (len(words) > 1, 0)]
            )
            words[pos : pos + num_removed] = self.random.sample(
                self.vocabulary, num_added
            )
        return " ".join(words)


def make_edge_case_rows(
    generator: TextGenerator, first_id: int = 10_000
) -> list[tuple]:
    """Build rows covering edge-case and long texts, duplicate rows and IDs, and null or extreme IDs."""
    duplicate_row = (first_id - 1, generator.text(30))
    return [
        *enumerate([*EDGE_CASE_TEXTS, generator.text(20_000), "x" * 5000], first_id),
        duplicate_row,
        duplicate_row,
        (first_id - 1, generator.text(30)),
        (None, generator.text(30)),
        (-(2**63), generator.text(30)),
        (2**63 - 1, generator.text(30)),
    ]


def documents(spark, rows):
    """Build a (doc_id, text) DataFrame with extra columns to expose name collisions in operators."""
    ids, texts = (list(column) for column in zip(*rows)) if rows else ([], [])
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    colliding_names = (
        "key row id size group score removed removed_lines block ids words position"
    )
    columns |= {
        name: pa.array(["kept"] * len(ids), pa.string())
        for name in colliding_names.split()
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def pages(spark, rows):
    """Build a (page_id, url, html) DataFrame with extra columns to expose name collisions."""
    schema = "page_id bigint, url string, html string, host string, label string, text string"
    return make_df(spark, schema, rows)
