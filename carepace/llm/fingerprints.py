"""Order MinHash fingerprints (Marçais et al., 2019), which track edit distance. Uses built-in functions only.

A k-mer is a run of words. Its repeats are numbered, so that how often it occurs counts. Each entry of a fingerprint
takes the few numbered k-mers with the least hashes, puts them back in text order, and hashes that tuple. Two texts
agree on an entry only if they share those k-mers in the same order: moving paragraphs about lowers the likeness,
where plain MinHash would not notice.

One hash function serves several entries by dealing the k-mers into bins, as in one-permutation hashing. With
``bin_bits=0`` each entry has a function of its own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepace.llm.corpus import bind_once

_EMPTY_ENTRY = "-"

# A hash and an index share one long, the hash above, because arrays of plain longs sort many times faster than structs.
_INDEX_MASK = 2**32 - 1


def _pack_hash_and_index(hashed: Column, index: Column) -> Column:
    return F.coalesce(hashed.bitwiseAND(~_INDEX_MASK).bitwiseOR(index), F.lit(0))


def _unpack_hash(packed: Column) -> Column:
    return F.shiftright(packed, 32)


def _unpack_index(packed: Column) -> Column:
    return packed.bitwiseAND(_INDEX_MASK).cast("int")


@dataclass(frozen=True)
class OrderMinHash:
    """Fingerprints of ``functions * 2**bin_bits`` entries, each a tuple of ``tuple_size`` k-mers of ``kmer_words``."""

    kmer_words: int = 2
    tuple_size: int = 2
    functions: int = 2
    bin_bits: int = 5

    def fingerprint(self, text: Column) -> Column:
        """The entries in hexadecimal, joined by colons; ``-`` stands for a bin without k-mers.

        Words are separated by ASCII white space. The k-mers at the end of a text are shorter, so every word starts
        one. Null, empty and blank texts share one fingerprint.
        """
        words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s"), "")
        return bind_once(bind_once(words, self._sorted_kmers), self._signature)

    def _sorted_kmers(self, words: Column) -> Column:
        """Each k-mer's hash and position. Sorting brings the occurrences of a k-mer together, in text order."""

        def kmer(position: Column) -> Column:
            return _pack_hash_and_index(
                F.xxhash64(
                    *(F.get(words, position + step) for step in range(self.kmer_words))
                ),
                position,
            )

        return F.sort_array(
            F.transform(
                F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0))), kmer
            )
        )

    def _signature(self, kmers: Column) -> Column:
        def entries(first_of_run: Column, seed: Column) -> Column:
            def drawn(kmer: Column, index: Column) -> Column:
                occurrence = index - first_of_run[index]
                return _pack_hash_and_index(
                    F.xxhash64(_unpack_hash(kmer), occurrence, seed), index
                )

            minimal = bind_once(
                F.sort_array(F.transform(kmers, drawn)), self._least_of_each_bin
            )
            return bind_once(minimal, lambda draws: self._tuple_hashes(draws, kmers))

        seeds = F.sequence(F.lit(1), F.lit(self.functions))
        by_function = bind_once(
            _first_occurrence_indices(kmers),
            lambda firsts: F.transform(seeds, lambda seed: entries(firsts, seed)),
        )
        return F.array_join(F.flatten(by_function), ":")

    def _bin(self, draw: Column) -> Column:
        return F.shiftrightunsigned(F.shiftrightunsigned(draw, 1), 63 - self.bin_bits)

    def _least_of_each_bin(self, draws: Column) -> Column:
        def is_among_first(draw: Column, index: Column) -> Column:
            return ~self._bin(F.get(draws, index - self.tuple_size)).eqNullSafe(
                self._bin(draw)
            )

        return F.filter(draws, is_among_first)

    def _tuple_hashes(self, draws: Column, kmers: Column) -> Column:
        def placed(draw: Column) -> Column:
            kmer = kmers[_unpack_index(draw)]
            return F.struct(
                _unpack_index(kmer).alias("position"), _unpack_hash(kmer).alias("kmer")
            )

        def entry(chosen: Column) -> Column:
            in_text_order = F.sort_array(F.transform(chosen, placed))["kmer"]
            digits = F.hex(F.shiftrightunsigned(F.xxhash64(in_text_order), 32))
            return F.when(F.size(chosen) > 0, digits).otherwise(_EMPTY_ENTRY)

        bins = F.sequence(F.lit(0), F.lit(2**self.bin_bits - 1))
        return F.transform(
            bins,
            lambda number: bind_once(
                F.filter(draws, lambda draw: self._bin(draw) == number), entry
            ),
        )


def _first_occurrence_indices(kmers: Column) -> Column:
    """For each entry of the sorted k-mers, the index of that k-mer's first occurrence."""
    size = F.size(kmers)

    def starts_run(index: Column) -> Column:
        return ~_unpack_hash(F.get(kmers, index - 1)).eqNullSafe(
            _unpack_hash(kmers[index])
        )

    def repeated(starts: Column) -> Column:
        return F.transform(
            starts,
            lambda at, run: F.array_repeat(
                at, F.coalesce(F.get(starts, run + 1), size) - at
            ),
        )

    return F.flatten(
        bind_once(F.filter(F.sequence(F.lit(0), size - 1), starts_run), repeated)
    )


def fingerprint_documents(
    docs: DataFrame, sketch: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add each row's ``fingerprint``. It depends on nothing but the text, and nothing is shuffled."""
    return docs.withColumn("fingerprint", sketch.fingerprint(F.col("text")))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """The share of agreeing entries among those that either of two fingerprints fills: 0 to 1, and 1 for equal ones."""

    def agreement(one: Column, other: Column) -> Column:
        return F.when((one != _EMPTY_ENTRY) | (other != _EMPTY_ENTRY), one == other)

    def share(filled: Column) -> Column:
        return 1 - F.array_size(F.array_remove(filled, True)) / F.greatest(
            F.size(filled), F.lit(1)
        )

    return bind_once(
        F.array_compact(F.zip_with(F.split(left, ":"), F.split(right, ":"), agreement)),
        share,
    )
