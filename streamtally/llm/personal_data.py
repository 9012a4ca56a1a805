"""Finds mail addresses, IP addresses, card numbers and phone numbers in texts.

Fixed patterns find the usual notations. A character tagger, trained on labelled
spans, reads every text as a whole and adds values in looser notations, such as a
phone number without its country code, a card number parted by dots, a mail address
written as "name at host dot org" or a phone number in words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.span_tagger import WINDOW, SpanTagger, training_rows
from streamtally.llm.text_hashes import map_texts

KINDS = ("email", "ip", "card", "phone")
CONTEXT_TEXTS = 400
CONTEXT_LENGTH = 5_000
EXAMPLES = 8_000
STEPS = 500
BATCH_CHARACTERS = 1_000_000

LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A digit run that does not lead to a match from its start does not from later on either.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]+")
DIGIT_WORDS = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")
SPOKEN = re.compile("|".join(DIGIT_WORDS), re.IGNORECASE)

Span = tuple[str, int, int]


def luhn_holds(digits: str) -> bool:
    """Whether a number's last digit fits the others by the Luhn formula."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def fits(kind: str, value: str) -> bool:
    """Whether a value found for a kind has the numbers that the kind needs."""
    digits = "".join(DIGITS.findall(value))
    if kind == "ip":
        parts = DIGITS.findall(value)
        return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn_holds(digits)
    return kind != "phone" or 9 <= len(digits) <= 15


def mail_addresses(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses that do not overlap, found from their @ signs."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[Span]:
    """The spans of all patterns, by kind and then start."""
    spans = [("email", a, b) for a, b in mail_addresses(text)] if "@" in text else []
    if DIGITS.search(text):
        for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
            spans.extend((kind, *m.span()) for m in pattern.finditer(text) if fits(kind, m[0]))
    return spans


def labelled_examples(contexts: Sequence[str], count: int = EXAMPLES, seed: int = 6) -> list[tuple[str, list[Span]]]:
    """Pieces of the given texts with invented values put in, and the values' spans.

    Values come in usual and in looser notations. A third of the pieces get
    numbers that are no personal data: versions, dates, amounts, hexadecimal keys.
    Labels follow the notation; whether a number's check digit holds is tested
    when spans are found.
    """
    random = np.random.default_rng(seed)
    pick = lambda options: options[int(random.integers(len(options)))]
    digits = lambda n: "".join(map(str, random.integers(0, 10, n)))
    words = [word for text in contexts for word in text.split()] or ["text"]
    plain = lambda: "".join(c for c in pick(words).lower() if c.isascii() and c.isalpha())[:12] or "box"

    def value() -> tuple[str | None, str]:
        kind = pick([*KINDS, "email", "phone", None, None, None])
        if kind == "email" and random.random() < 0.5:
            at, dot = pick([(" at ", " dot "), (" at ", " dot "), (" AT ", " DOT "), (" [at] ", " [dot] "), ("(at)", "(dot)"),
                            (" (at) ", ".")])
            name = pick([plain(), plain() + dot + plain(), plain() + digits(2)])
            return kind, name + at + dot.join([plain(), *pick([[], [plain()]]), pick(["com", "org", "net", "io", "de"])])
        if kind == "email":
            name = pick([pick(words), pick(words).lower() + "." + digits(2), digits(3) + "_" + pick(words)[:8]])
            name = "".join(c for c in name if c in LOCAL_PART).strip(".-%+") or "box"
            host = pick(["mail" + digits(1) + ".example.com", "example.org", "post.example.net"])
            return kind, name + pick(["@", "@", " @ "]) + host
        if kind == "ip":
            return kind, ".".join(str(x) for x in random.integers(0, 256, 4))
        if kind == "card":
            number = digits(16)
            sign = pick(["", "", " ", "-", ".", "/"])
            return kind, sign.join(number[i:i + 4] for i in range(0, 16, 4))
        if kind == "phone" and random.random() < 0.3:
            spoken = [DIGIT_WORDS[i] for i in random.integers(0, 10, int(random.integers(9, 13)))]
            return kind, pick([" ", " ", "-", ", "]).join(spoken)
        if kind == "phone":
            a, b, c = digits(3), digits(3), digits(4)
            return kind, pick([f"+{digits(1)} ({a}) {b}-{c}", f"+{digits(2)} {a} {b} {c}", f"({a}) {b}-{c}",
                               f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"00{digits(2)} {a} {b} {c}"])
        if random.random() < 0.4:  # the same words in plain prose
            return None, pick([f"{plain()} at {plain()}", f"at the {plain()}", f"a dot on {plain()}", f"{plain()} dot",
                               f"{pick(DIGIT_WORDS)} {plain()}", f"{pick(DIGIT_WORDS)} or {pick(DIGIT_WORDS)} {plain()}",
                               f"{plain()} at {plain()}. {plain()} com"])
        key = "".join(pick("0123456789abcdef") for _ in range(int(pick([8, 32, 40, 40]))))
        return None, pick([f'"{key}"', key, f"{digits(1)}.{digits(1)}", f"{digits(1)}.{digits(1)}.{digits(2)}",
                           f"20{digits(2)}-0{digits(1)}-1{digits(1)}", f"{digits(2)},{digits(3)}.{digits(2)}",
                           digits(int(random.integers(1, 9))), f"{digits(2)}:{digits(2)}", f"#{digits(4)}", "@" + pick(words)])

    examples = []
    for _ in range(count):
        text = pick(contexts) if contexts else ""
        at = int(random.integers(0, max(1, len(text) - WINDOW)))
        room = int(random.integers(0, 50))
        head = text[at:at + room].rstrip() + pick([" ", " ", "\n", ": ", " | ", " ("]) if room else ""
        kind, found = value()
        tail = pick([" ", " ", ", ", ". ", "\n", "!! ", "*** ", ") "]) + text[at + room:at + room + WINDOW]
        spans = [span for part, shift in ((head, 0), (tail, len(head) + len(found)))
                 for span in ((k, a + shift, b + shift) for k, a, b in pattern_spans(part))]
        examples.append((head + found + tail, [*spans, *([(kind, len(head), len(head) + len(found))] if kind else [])]))
    return examples


def fit_tagger(examples: Sequence[tuple[str, Sequence[Span]]], steps: int = STEPS) -> SpanTagger:
    """A tagger trained on texts with labelled spans."""
    tagger = SpanTagger(KINDS)
    tagger.fit(*training_rows(examples, KINDS), steps=steps, batch=64)
    return tagger


def added_spans(text: str, base: Sequence[Span], tagged: Sequence[Span]) -> list[Span]:
    """The tagged spans that hold up: whole words with the right numbers, apart from the base spans.

    Digits may be written as words. A mail address has no numbers to check; it needs
    a name and a host with an ending. No value is longer than a training example.
    """
    edge = lambda i: i < 0 or i >= len(text) or not text[i].isalnum()
    kept = []
    for kind, start, end in tagged:
        value = SPOKEN.sub(lambda word: str(DIGIT_WORDS.index(word[0].lower())), text[start:end])
        holds = end - start <= WINDOW and (
            fits(kind, value) if kind != "email" else len(set(re.findall(r"\w+", value))) >= 3)
        if holds and edge(start - 1) and edge(end) and all(end <= a or b <= start for _, a, b in base):
            kept.append((kind, start, end))
    return kept


def find_personal_data(df: DataFrame, key: str, text: str, tagger: SpanTagger) -> DataFrame:
    """One row per document: ``key``, ``base`` and ``spans``, each in the order of kinds and starts.

    ``base`` has what the patterns find and ``spans`` also what the tagger adds,
    as structs of ``kind``, ``start`` and ``end`` in code points, the end
    exclusive. A null text is empty. Repeated rows stay; other columns are ignored.
    """
    shared = df.sparkSession.sparkContext.broadcast(tagger)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    order = {name: i for i, name in enumerate(KINDS)}
    as_rows = lambda spans: [dict(zip(("kind", "start", "end"), s))
                             for s in sorted(spans, key=lambda s: (order[s[0]], s[1], s[2]))]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [value.as_py() or "" for value in batch.column(1)]
            base, spans, first = [pattern_spans(text) for text in texts], [], 0
            while first < len(texts):
                last, size = first + 1, len(texts[first])
                while last < len(texts) and size + len(texts[last]) <= BATCH_CHARACTERS:
                    size, last = size + len(texts[last]), last + 1
                tagged = shared.value.spans(texts[first:last])
                spans.extend([*base[i], *added_spans(texts[i], base[i], found)] for i, found in enumerate(tagged, first))
                first = last
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(as_rows, base), kind),
                                              pa.array(map(as_rows, spans), kind)], names=["key", "base", "spans"])

    span = "array<struct<kind:string,start:bigint,end:bigint>>"
    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return map_texts(rows, found, f"key {df.schema[key].dataType.simpleString()}, base {span}, spans {span}"
                           ).withColumnRenamed("key", key)


def context_texts(df: DataFrame, key: str, text: str, count: int = CONTEXT_TEXTS) -> list[str]:
    """A stretch of 5,000 characters from anywhere in each of ``count`` texts, as surroundings for training examples."""
    filled, order = df.filter(F.col(text) != ""), F.xxhash64(key)
    # The hashes alone find the bound, so that tasks send only texts that are used.
    bound = filled.select(order.alias("hash")).orderBy("hash").limit(count).agg(F.max("hash")).first()[0]
    room = F.greatest(F.length(text) - CONTEXT_LENGTH, F.lit(0)) + 1
    stretch = F.substring(text, (F.pmod(F.xxhash64(key, F.lit(1)), room) + 1).cast("int"), CONTEXT_LENGTH)
    return [row[0] for row in filled.filter(order <= F.lit(bound)).orderBy(order).limit(count).select(stretch).collect()]
