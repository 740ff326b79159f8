"""Language identification by cross-parsing: which language's known text spells a document in fewest phrases."""

from __future__ import annotations

import math

import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from traintrack.llm.texts import per_batch, read_documents

LEARNED_DOCUMENTS = 25
KEPT_WORDS = 400_000
UNKNOWN = "und"
WORDS = regex.compile(r"[\p{L}\p{M}]+")
LETTER = regex.compile(r"\p{L}")


class SuffixAutomaton:
    """All substrings of a text as paths from one state; built letter by letter."""

    def __init__(self, text: str):
        self.next: list[dict[str, int]] = [{}]
        link, length, last = [-1], [0], 0
        for letter in text:
            new, at = len(self.next), last
            self.next.append({})
            length.append(length[last] + 1)
            link.append(0)
            while at >= 0 and letter not in self.next[at]:
                self.next[at][letter] = new
                at = link[at]
            if at >= 0:
                old = self.next[at][letter]
                if length[old] == length[at] + 1:
                    link[new] = old
                else:
                    copy = len(self.next)
                    self.next.append(dict(self.next[old]))
                    length.append(length[at] + 1)
                    link.append(link[old])
                    while at >= 0 and self.next[at].get(letter) == old:
                        self.next[at][letter] = copy
                        at = link[at]
                    link[old] = link[new] = copy
            last = new

    def phrases(self, word: str) -> int:
        """Number of longest matches, one after the other, that spell the word; an unknown letter is one too."""
        following, state, count = self.next, 0, 1
        for letter in word:
            then = following[state].get(letter)
            if then is None:
                count += state > 0
                then = following[0].get(letter, 0)
                count += then == 0
            state = then
        return count - (state == 0)


class Phrases(dict):
    """Phrases of a word in each language, packed into one number with 40 bits for each."""

    def __init__(self, automata: list[SuffixAutomaton]):
        super().__init__()
        self.automata = automata

    def __missing__(self, word: str) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        marked = f" {word} "
        value = self[word] = sum(a.phrases(marked) << 40 * i for i, a in enumerate(self.automata))
        return value


def learning_texts(docs: DataFrame) -> dict[str, str]:
    """Distinct words of a bounded sample of each language's documents, a blank around each.

    At most LEARNED_DOCUMENTS documents a language are taken, in the order of a
    hash, with all of their words.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id", "text"), "doc_id")
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "lang", "text")
    sample = labelled.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= LEARNED_DOCUMENTS)
    words: dict[str, dict[str, None]] = {}
    for row in sample.orderBy("lang", "n").select("lang", "text").toLocalIterator():
        words.setdefault(row.lang, {}).update(dict.fromkeys(WORDS.findall(row.text.lower())))
    return {lang: f" {' '.join(known)} " for lang, known in sorted(words.items())}


def identify_languages(docs: DataFrame, texts: dict[str, str]) -> DataFrame:
    """(doc_id, lang_pred, score) from the text alone, given known text by language.

    Every text is parsed word by word into the longest pieces that a language's
    known text contains. The phrase count, times the bits that name a place in that
    text, is the cost of the document in that language; the least wins, the first by
    name in a tie. The score is how much less it costs than the runner-up, from 0 to 1.
    Null texts and texts without a letter are ``und`` with score 0, as is everything
    if no language is known. Repeated rows are judged alike.
    """
    names = list(texts)

    def prepare():
        phrases = Phrases([SuffixAutomaton(t) for t in texts.values()])
        bits = [math.log2(len(t)) for t in texts.values()]

        def judge(text: str | None) -> tuple[str, float]:
            found = WORDS.findall(text.lower()) if text and names and LETTER.search(text) else []
            if not found:
                return UNKNOWN, 0.0
            total = sum(map(phrases.__getitem__, found))
            costs = [((total >> 40 * i) & (2**40 - 1)) * b for i, b in enumerate(bits)]
            best = min(range(len(names)), key=costs.__getitem__)
            others = [c for i, c in enumerate(costs) if i != best]
            return names[best], 1 - costs[best] / min(others) if others and min(others) else 1.0

        def step(batch):
            judged = [judge(t) for t in batch["text"].to_pylist()]
            return {"doc_id": batch["doc_id"], "lang_pred": [j[0] for j in judged], "score": [j[1] for j in judged]}

        return step

    return per_batch(docs.select(F.col("doc_id").cast("long"), "text"), prepare, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Languages of the ``documents`` table, learnt from the two thirds that are not held out."""
    docs = read_documents(spark, source_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    predicted = identify_languages(docs, learning_texts(docs.filter(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
