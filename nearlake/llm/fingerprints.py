"""Order MinHash fingerprints, from built-in functions alone and without a shuffle.

Plain MinHash sees a text as a set, so it misses reordering and repetition. Order MinHash (Marçais
et al., "Locality-sensitive hashing for the edit distance", 2019) numbers the occurrences of each
k-mer, takes the few that a random permutation puts first, and hashes them in their text order.

The permutations here are rotations of one hash ring. Each is uniformly random by itself, and one
sort of a text's k-mers serves them all.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_repeat,
    call_function,
    coalesce,
    col,
    get,
    greatest,
    least,
    lit,
    log2,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from nearlake.errors import require_positive
from nearlake.functions.batches import ColumnLike, column
from nearlake.functions.expressions import constant_array, pushdown_barrier
from nearlake.llm.texts import unused_column_names

# What a k-mer is made of. Long words count by piece. The scripts from Thai onwards, among which are
# those without spaces, count by character.
WORDS = r"[!-\x{dff}]{1,24}|[^\x00-\x20]"
CHARACTERS = r"(?s)."

# A k-mer is one number, its hash above its position, so that plain arrays are sorted.
_POSITION_BITS = 30
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_HASH_MASK = ~_POSITION_MASK
_HEX_DIGITS = 8


def count_below(ordered: Column, value: Column) -> Column:
    """How many elements of a sorted array are less than `value`, by binary search."""
    top_bit = log2(size(ordered) + 1).cast("int")

    def try_bit(count: Column, bit: Column) -> Column:
        further = count + call_function("shiftleft", lit(1), bit)
        return when(get(ordered, further - 1) < value, further).otherwise(count)

    return aggregate(sequence(top_bit, lit(0), lit(-1)), lit(0), try_bit)


def _hash_with_position(position: Column, *parts: Column) -> Column:
    return xxhash64(*parts).bitwiseAND(_HASH_MASK).bitwiseOR(position)


def _kmer(units: Column, position: Column, k: int) -> list[Column]:
    return [get(units, position + step) for step in range(k)]


def _sorted_kmers(units: Column, k: int) -> Column:
    """Every k-mer, with the occurrences of equal ones side by side in text order."""
    positions = sequence(lit(0), greatest(size(units) - k, lit(0)))
    return sort_array(
        transform(positions, lambda at: _hash_with_position(at, *_kmer(units, at, k)))
    )


def _hash_ring(kmers: Column) -> Column:
    """Every k-mer, hashed anew with the number of its occurrence, in the order of those hashes."""

    def numbered(kmer: Column, index: Column) -> Column:
        first_possible = kmer.bitwiseAND(_HASH_MASK)
        repeats = get(kmers, index - 1) >= first_possible
        occurrence = when(
            repeats, index - count_below(kmers, first_possible)
        ).otherwise(0)
        return _hash_with_position(
            kmer.bitwiseAND(_POSITION_MASK), first_possible, occurrence
        )

    return sort_array(transform(kmers, numbered))


def _signature(
    ring: Column, units: Column, k: int, tuple_size: int, length: int
) -> Column:
    def tuple_hash(origin: Column) -> Column:
        first = array_repeat(
            count_below(ring, origin), least(size(ring), lit(tuple_size))
        )
        minimal = transform(
            first, lambda index, step: get(ring, (index + step) % size(ring))
        )
        positions = transform(
            minimal, lambda kmer: kmer.bitwiseAND(_POSITION_MASK).cast("int")
        )
        kmers = transform(
            sort_array(positions), lambda at: xxhash64(*_kmer(units, at, k))
        )
        return F.hash(origin, kmers)

    origins = [(turn << 64) // length - (1 << 63) for turn in range(length)]
    return transform(constant_array(origins, "bigint"), tuple_hash)


def with_fingerprint(
    docs: DataFrame,
    text: str = "text",
    name: str = "fingerprint",
    *,
    unit: str = WORDS,
    k: int = 2,
    tuple_size: int = 2,
    length: int = 64,
) -> DataFrame:
    """Add or replace the column `name`: `length` integers, each the hash of `tuple_size` k-mers.

    A k-mer is `k` successive matches of the pattern `unit` in the whole text. A text with fewer is
    one k-mer, and null counts as empty. The fingerprint depends on the text alone, so equal texts
    and repeated rows get equal ones.
    """
    require_positive(k=k, tuple_size=tuple_size, length=length)
    units, kmers, ring, signature = unused_column_names(
        docs, "units", "kmers", "ring", "signature"
    )
    whole_text = coalesce(col(text), lit(""))
    steps = (
        docs.withColumn(units, regexp_extract_all(whole_text, lit(unit), 0))
        .withColumn(kmers, _sorted_kmers(col(units), k))
        .withColumn(ring, _hash_ring(col(kmers)))
    )
    hashes = _signature(col(ring), col(units), k, tuple_size, length)
    signed = steps.select("*", pushdown_barrier(**{signature: hashes}))
    return signed.withColumn(name, col(signature)).drop(units, kmers, ring, signature)


def fingerprint_similarity(first: ColumnLike, second: ColumnLike) -> Column:
    """The share of places, from 0 to 1, at which two fingerprints agree."""
    agreements = zip_with(first, second, lambda a, b: a == b)
    return size(F.filter(agreements, lambda agrees: agrees)) / size(column(first))


def as_hex(fingerprint: ColumnLike) -> Column:
    """A fingerprint as text, eight hexadecimal digits for each integer."""

    def digits(value: Column) -> Column:
        return lpad(F.hex(value.bitwiseAND(0xFFFFFFFF)), _HEX_DIGITS, "0")

    return lower(array_join(transform(fingerprint, digits), ""))
