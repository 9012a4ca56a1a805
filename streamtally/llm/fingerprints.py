"""Document fingerprints by one-permutation MinHash with optimal densification.

Every run of five words is hashed once. The top bits of the hash name one of
256 bins and each bin keeps its smallest hash. An empty bin copies a filled one
found by hash functions of the bin's own number, the same for every document.
Four low-order bits of each bin's hash, mixed with the bin's number, are stored as
one hexadecimal digit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.llm.numbering import plain_text
from streamtally.llm.ordering import with_following

WORDS = 5
BINS = 256
BITS = 4
PROBES = 12

_LOW = (1 << 32) - 1
_BELOW_BIN = (1 << 56) - 1


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, 56)


def add_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of ``text`` as a string of ``BINS`` hexadecimal digits.

    Words are runs of non-blank characters, compared in lower case. A text of
    fewer than five words counts as one run of the words it has; a null text
    counts as empty. Equal texts get equal fingerprints.
    """
    words = F.split(F.trim(F.lower(plain_text(text))), r"\s+")
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    runs = F.transform(
        F.slice("_words", F.lit(1), F.greatest(F.size("_words") - (WORDS - 1), F.lit(1))),
        lambda word, i: F.xxhash64(word, *[F.get("_words", i + k) for k in range(1, WORDS)]))
    # A largest possible value for each bin makes every bin appear, in order, after sorting.
    ends = F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: F.shiftleft(b.cast("long"), 56).bitwiseOR(
        F.lit(_BELOW_BIN)))
    smallest = F.filter("_sorted", lambda value, i: (i == 0) | (_bin(value) != _bin(F.get("_sorted", i - 1))))
    least_hashes = F.transform(smallest, lambda value: F.when(
        value.bitwiseAND(F.lit(_BELOW_BIN)) != _BELOW_BIN, value.bitwiseAND(F.lit(_LOW))))

    def densified(own: Column, place: Column) -> Column:
        # Odd factors make each probe a permutation of the bins.
        probes = [F.get("_least", (place * (2 * (37 * k + 11) + 1) + 101 * k + 17) % BINS) for k in range(PROBES)]
        # The filled bin of least hash, for texts that fill few bins. Its low half carries the bin's hash.
        least = F.array_min(F.transform("_filled", lambda entry: F.xxhash64(
            place, F.shiftright(entry, 32)).bitwiseAND(F.lit(~_LOW)).bitwiseOR(entry.bitwiseAND(F.lit(_LOW)))))
        value = F.coalesce(own, *probes, F.when(F.size("_filled") > 0, least.bitwiseAND(F.lit(_LOW))))
        # With its number mixed in, bins that copy one hash agree by chance independently.
        return F.xxhash64(value, place).bitwiseAND(F.lit((1 << BITS) - 1))

    filled = F.array_compact(F.transform(
        "_least", lambda value, place: F.shiftleft(place.cast("long"), 32).bitwiseOR(value)))
    return (df.withColumn("_words", hashes)
            .withColumn("_sorted", F.sort_array(F.concat(runs, ends)))
            .withColumn("_least", least_hashes)
            .withColumn("_filled", filled)
            .withColumn(name, F.array_join(F.transform(F.transform("_least", densified), lambda digit: F.lower(
                F.hex(digit))), ""))
            .drop("_words", "_sorted", "_least", "_filled"))


def likeness(a: str, b: str) -> Column:
    """The estimated Jaccard similarity of two fingerprints, from 0 to 1.

    Unequal bins still agree in their stored bits once in 2**BITS times, and
    the estimate takes that share out.
    """
    same = F.size(F.filter(F.zip_with(F.split(F.col(a), ""), F.split(F.col(b), ""), lambda x, y: x == y), lambda x: x))
    chance = 1.0 / (1 << BITS)
    return F.greatest(F.lit(0.0), (same / F.lit(float(BINS)) - chance) / (1 - chance))


def fingerprint_edits(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Fingerprints of each text, and of the text with its end replaced.

    The last third of a text (rounded down, in code points) gives way to as many
    code points from the start of the next document in descending ``key``, or to
    all of them where it has fewer; the first document follows the last. Returns
    ``key``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``. One document
    alone is its own next. Repeated rows stay; other columns are ignored.
    """
    rows = add_fingerprint(docs.select(F.col(key), plain_text(text).alias("_text")), "_text", "fingerprint")
    paired = with_following(rows, key, {"_next_text": "_text", "_next": "fingerprint"})
    cut = F.floor(F.char_length("_text") / 3).cast("int")
    edited = (paired.withColumn("n_chars", F.char_length("_text").cast("long"))
              .withColumn("_edited", F.concat(F.substring("_text", F.lit(1), F.char_length("_text") - cut),
                                              F.substring("_next_text", F.lit(1), cut)))
              .drop("_text", "_next_text"))
    return add_fingerprint(edited, "_edited", "edited_fingerprint").select(
        key, "n_chars", F.sha2(F.col("_edited").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "_next").alias("near_next"))
