"""SimHash fingerprints of weighted features and exact Hamming radius search. Runs entirely in the JVM."""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    expr,
    inline,
    posexplode,
    when,
)

from yearbook.functions.evaluation import typed_literal
from yearbook.llm.frames import join_lookup_table

FINGERPRINT_BITS = 64


def simhash(feature_col: str, weight_col: str) -> Column:
    """Aggregate 64-bit feature hashes into a SimHash fingerprint, setting each bit by weighted majority vote."""
    votes = (
        f"sum(if(getbit({feature_col}, {bit}) = 1, {weight_col}, -{weight_col}))"
        for bit in range(FINGERPRINT_BITS)
    )
    return expr(
        " | ".join(
            f"if({vote} > 0, shiftleft(1L, {bit}), 0L)"
            for bit, vote in enumerate(votes)
        )
    )


@dataclass(frozen=True)
class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012).

    Fingerprints are split into ``blocks``. If two differ in at most ``radius`` bits, at least one block differs in
    at most ``radius // blocks`` bits. Expanding each block of an indexed fingerprint to all values within that
    distance therefore lets an equi-join find every such pair.
    """

    radius: int = 14
    blocks: int = 5

    def __post_init__(self) -> None:
        if not (
            0 <= self.radius <= FINGERPRINT_BITS
            and 2 <= self.blocks <= FINGERPRINT_BITS
        ):
            raise ValueError(
                f"radius must be from 0 to {FINGERPRINT_BITS}, and blocks from 2 to {FINGERPRINT_BITS}"
            )

    def search(
        self, query_df: DataFrame, indexed_df: DataFrame, same: list[str]
    ) -> DataFrame:
        """Return the row pairs that match on the join keys ``same`` and whose ``fingerprint`` is within the radius.

        Each pair appears once, with the remaining columns of both rows and their Hamming ``distance``.
        """
        masks = typed_literal(self._masks(), "array<long>")
        block = col("block")
        variants = inline(
            typed_literal(self._variants(), "array<struct<block: int, flips: long>>")
        )
        entries = indexed_df.select("*", variants).withColumnRenamed(
            "fingerprint", "indexed"
        )
        entries = entries.withColumn(
            "bits", col("indexed").bitwiseXOR(col("flips")).bitwiseAND(masks[block])
        )
        probes = query_df.select("*", posexplode(masks).alias("block", "mask"))
        probes = probes.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))

        diff_bits = col("fingerprint").bitwiseXOR(col("indexed"))
        block_matches = (
            bit_count(diff_bits.bitwiseAND(mask)) <= self.radius // self.blocks
            for mask in self._masks()
        )
        first_matching_block = coalesce(
            *(when(is_match, i) for i, is_match in enumerate(block_matches))
        )
        pairs = join_lookup_table(
            probes,
            entries,
            [*same, "block", "bits"],
            indexed_df.count() * len(self._variants()),
        )
        pairs = pairs.withColumn("distance", bit_count(diff_bits))
        matches = pairs.filter(
            (col("distance") <= self.radius) & (block == first_matching_block)
        )
        return matches.drop("block", "bits", "mask", "flips", "fingerprint", "indexed")

    def _block_bits(self) -> list[range]:
        return [
            range(block, FINGERPRINT_BITS, self.blocks) for block in range(self.blocks)
        ]

    def _masks(self) -> list[int]:
        return [_signed_bitmask(bits) for bits in self._block_bits()]

    def _variants(self) -> list[dict[str, int]]:
        return [
            {"block": block, "flips": _signed_bitmask(flipped_bits)}
            for block, bits in enumerate(self._block_bits())
            for num_flips in range(self.radius // self.blocks + 1)
            for flipped_bits in itertools.combinations(bits, num_flips)
        ]


def _signed_bitmask(bits: range | tuple[int, ...]) -> int:
    """Return the signed 64-bit integer with only the given bits set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)
