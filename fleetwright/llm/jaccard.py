"""Exact Jaccard similarity self-join of documents on their word shingles.

Documents with identical shingle sets form one equivalence class. Within each neighbourhood (see :mod:`shingles`),
classes are bucketed into bands by set size, so that matching sets fall in the same or adjacent bands, and large
bands are split into blocks. Each task joins one tile (a pair of blocks): it hashes every set into a bitmap, prunes
pairs with an upper bound on overlap derived from the bitmaps' Hamming distance, and verifies the remaining
candidates by intersecting their sorted arrays. A link is a pair that meets the similarity threshold.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.llm.arrays import (
    unpack_binary_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from fleetwright.llm.components import (
    FOREST_SCHEMA,
    connected_components,
    union_components,
    with_component,
)
from fleetwright.llm.frames import (
    map_tiles,
    deduplicate_by_key,
    checkpoint,
    checkpoint_with_metrics,
    salted_join,
    task_records,
    text_column,
)
from fleetwright.llm.shingles import ShingleSettings, shingle_sets, with_neighbourhood
from fleetwright.operators.skew import Lookup

_BITS_PER_SHINGLE = 2
# Each set counts as at least this fraction of a block's capacity, which bounds the number of pairs per tile.
_MIN_BLOCK_FRACTION = 0.001
# Widen bands slightly so that rounding errors cannot put matching sets two bands apart.
_BAND_MARGIN = 1.001
_LINKS_SCHEMA = "left_id long, right_id long, overlap long, similarity double"


class Tile:
    """Shingle sets and bitmap signatures for a pair of blocks. The right block starts at row ``split``."""

    def __init__(
        self, batch: pa.RecordBatch, split: int, shingling: ShingleSettings
    ) -> None:
        self.ids = batch["class_id"].to_numpy()
        self.split = split
        self.shingling = shingling
        self.offsets, self.shingles = unpack_binary_array(batch["shingles"], np.uint64)
        self.sizes = np.diff(self.offsets)
        bits = np.zeros(
            (len(batch), 64 * math.ceil(_BITS_PER_SHINGLE * self.sizes.max() / 64)),
            bool,
        )
        bits[offsets_to_row_indices(self.offsets), self.shingles % bits.shape[1]] = True
        self.bitmaps = np.packbits(bits, axis=1).view(np.uint64)

    def rows(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each row index in the left block with the indices of the candidates to compare it against."""
        for row in range(self.split or len(self.ids)):
            yield row, np.arange(max(self.split, row + 1), len(self.ids))

    def overlap_bounds(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return an upper bound on the overlap between the set at ``row`` and each candidate."""
        # Each differing bit implies at least one shingle in the symmetric difference of the two sets.
        hamming_distances = np.bitwise_count(
            self.bitmaps[candidates] ^ self.bitmaps[row]
        ).sum(axis=1, dtype=np.int64)
        row_size = self.sizes[row]
        candidate_sizes = self.sizes[candidates]
        return np.minimum(
            (row_size + candidate_sizes - hamming_distances) // 2,
            np.minimum(row_size, candidate_sizes),
        )

    def linked(self, row: int, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates whose similarity to the set at ``row`` meets the threshold, and their overlaps."""
        candidates = candidates[
            self.shingling.links(
                self.overlap_bounds(row, candidates),
                self.sizes[row] + self.sizes[candidates],
            )
        ]
        candidate_sizes = self.sizes[candidates]
        row_shingles = self.shingles[self.offsets[row] : self.offsets[row + 1]]
        candidate_shingles = self.shingles[
            concat_ranges(self.offsets[candidates], candidate_sizes)
        ]
        is_shared = (
            row_shingles.take(
                np.searchsorted(row_shingles, candidate_shingles), mode="clip"
            )
            == candidate_shingles
        )
        overlaps = np.add.reduceat(
            is_shared, lengths_to_offsets(candidate_sizes)[:-1], dtype=np.int64
        )
        is_match = self.shingling.links(overlaps, len(row_shingles) + candidate_sizes)
        return candidates[is_match], overlaps[is_match]

    def links(self) -> pa.Table:
        """Return all pairs in the tile that meet the similarity threshold."""
        matches = [self.linked(row, candidates) for row, candidates in self.rows()]
        left = np.repeat(
            np.arange(len(matches)), [len(matched_rows) for matched_rows, _ in matches]
        )
        right, overlaps = map(np.concatenate, zip(*matches, strict=True))
        min_ids, max_ids = np.sort([self.ids[left], self.ids[right]], axis=0)
        similarity = overlaps / (self.sizes[left] + self.sizes[right] - overlaps)
        return pa.table(
            {
                "left_id": min_ids,
                "right_id": max_ids,
                "overlap": overlaps,
                "similarity": similarity,
            }
        )

    def forest(self) -> pa.Table:
        """Return a union-find forest of the tile's components, skipping pairs that are already connected."""
        labels = np.arange(len(self.ids))
        for row, candidates in self.rows():
            if len(unconnected := candidates[labels[candidates] != labels[row]]):
                matched_rows, _ = self.linked(row, unconnected)
                labels = union_components(
                    labels, np.full(len(matched_rows), row), matched_rows
                )
        return pa.table({"node": self.ids, "component": self.ids[labels]})


def _block_key(band_col: str, block_index: Column) -> Column:
    return F.struct(F.col(band_col).alias("band"), block_index.alias("piece"))


def _explode_pieces(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1))


def _band_pairs(bands: DataFrame) -> DataFrame:
    """Pair each block (``piece``) with every ``other`` band in its neighbourhood at the same or next size level."""
    level = F.col("band.level")
    left_df = bands.select(
        "*", "band.neighbourhood", F.explode(F.array(level, level + 1)).alias("level")
    )
    right_df = bands.select("band.neighbourhood", "band.level", "band", "pieces")
    pairs = left_df.join(
        right_df.toDF("neighbourhood", "level", "other", "other_pieces"),
        ["neighbourhood", "level"],
    )
    same_component = F.coalesce(F.col("band.camp") == F.col("other.camp"), F.lit(False))
    has_pairs = (F.col("band") < F.col("other")) | (
        (F.col("band") == F.col("other")) & (F.col("sets") > 1)
    )
    return pairs.filter(has_pairs & ~same_component).withColumn(
        "piece", _explode_pieces("pieces")
    )


def _build_tiles(pairs: DataFrame, right_index: Column) -> DataFrame:
    return pairs.select(
        _block_key("band", F.col("piece")).alias("left"),
        _block_key("other", right_index).alias("right"),
    )


def _build_all_tiles(bands: DataFrame) -> DataFrame:
    pairs = (
        _band_pairs(bands)
        .repartition("band", "piece")
        .withColumn("other_piece", _explode_pieces("other_pieces"))
    )
    return _build_tiles(pairs, F.col("other_piece")).filter(
        F.col("left") <= F.col("right")
    )


def _build_spanning_tree_tiles(bands: DataFrame) -> DataFrame:
    """Build a few tiles per block, forming a spanning tree of each band's blocks. Exhaustive for unsplit bands."""
    return _build_tiles(
        _band_pairs(bands), F.pmod(F.shiftright("piece", 1), "other_pieces")
    )


class JaccardJoin:
    """Links documents (``doc_id``, ``text``) whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A document's set contains 64-bit fingerprints of its
    distinct ``width``-word shingles, or of the whole word sequence if that is shorter. Text is never truncated, and
    the threshold is inclusive.

    Text that is null or has no words gets an empty set and no links. Rows with a null id are dropped, and duplicate
    ids are resolved by keeping the greatest text. Other columns are ignored. Empty input produces empty results.
    """

    def __init__(
        self, documents: DataFrame, width: int = 5, threshold: float = 0.75
    ) -> None:
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )
        self._shingling = ShingleSettings(
            width, Fraction(threshold).limit_denominator(1_000_000)
        )
        self._block_shingles = task_records(documents.sparkSession)
        texts = deduplicate_by_key(
            documents.select(F.col("doc_id").cast("long"), text_column()),
            "doc_id",
            "text",
        )
        sets = checkpoint(
            shingle_sets(texts, self._shingling).withColumn(
                "digest", F.unhex(F.sha2("shingles", 256))
            )
        )
        by_digest = sets.filter(F.col("digest").isNotNull()).groupBy(
            "digest", "n_shingles"
        )
        classes = by_digest.agg(
            F.min("doc_id").alias("class_id"),
            F.count("*").alias("copies"),
            F.first("shingles").alias("shingles"),
        )
        classes, metrics = checkpoint_with_metrics(
            classes, shingles=F.sum("n_shingles")
        )
        self._documents = sets.drop("shingles")
        self._shingles = classes.select("class_id", "shingles")
        self._classes = checkpoint(
            with_neighbourhood(classes, metrics["shingles"], self._shingling).drop(
                "shingles"
            )
        )

    def members(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles`` and ``class_id``, the smallest id with the same non-empty set."""
        return self._per_document(self._classes)

    def links(self) -> DataFrame:
        """Return all linked class pairs (``left_id`` < ``right_id``) with their ``overlap`` and ``similarity``."""
        shingling = self._shingling
        blocks, bands = self._banded(self._classes)
        return map_tiles(
            blocks,
            _build_all_tiles(bands),
            lambda *args: Tile(*args, shingling).links(),
            _LINKS_SCHEMA,
            "class_id",
        )

    def link_counts(self) -> DataFrame:
        """Return :meth:`members` with ``n_links``: the number of directly linked documents, including duplicates."""
        links = checkpoint(self.links().select("left_id", "right_id"))
        symmetric_links = links.union(links.select("right_id", "left_id")).toDF(
            "owner", "class_id"
        )
        neighbours = salted_join(
            symmetric_links,
            self._classes.select("class_id", "copies"),
            "class_id",
            "owner",
        )
        neighbour_counts = neighbours.groupBy(F.col("owner").alias("class_id")).agg(
            F.sum("copies").alias("partners")
        )
        counts_df = self._classes.join(neighbour_counts, "class_id", "left").fillna(
            {"partners": 0}
        )
        n_links = F.col("partners") + F.col("copies") - 1
        return self._per_document(
            counts_df.withColumn("n_links", n_links), n_links=F.lit(0)
        )

    def components(self) -> DataFrame:
        """Return :meth:`members` with ``component_id``, the smallest id in the document's connected component.

        A large cluster of near-duplicates takes linear work. The first pass joins only a few tiles per block. A
        second pass runs only for neighbourhoods with split bands, and skips all tiles that fall within a large
        component from the first pass.
        """
        blocks, bands = self._banded(self._classes)
        components_df = connected_components(
            self._forest(blocks, _build_spanning_tree_tiles(bands))
        )
        split_neighbourhoods = bands.filter(F.col("pieces") > 1).select(
            "band.neighbourhood"
        )
        if split_neighbourhoods.count():
            unresolved_df = Lookup(
                split_neighbourhoods.distinct(), ["neighbourhood"]
            ).keep(self._classes, ["class_id"])
            unresolved_df = checkpoint(
                with_component(unresolved_df, "class_id", components_df, "component")
            )
            sizes_df = unresolved_df.groupBy("component").agg(
                self._blocks_filled().alias("blocks")
            )
            large_components = sizes_df.filter(F.col("blocks") > 0.5).select(
                "component", F.col("component").alias("camp")
            )
            blocks, bands = self._banded(
                Lookup(large_components, ["component"]).join(
                    unresolved_df, "left", ["class_id"]
                )
            )
            components_df = connected_components(
                components_df.union(self._forest(blocks, _build_all_tiles(bands)))
            )
        labelled_df = with_component(
            self._classes, "class_id", components_df, "component_id"
        )
        return self._per_document(labelled_df, component_id=F.col("doc_id"))

    def _blocks_filled(self) -> Column:
        block_fraction = F.greatest(
            F.col("n_shingles") / self._block_shingles, F.lit(_MIN_BLOCK_FRACTION)
        )
        return F.sum(F.least(block_fraction, F.lit(1.0)))

    def _banded(self, classes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the sets with their ``block``, and the bands. Sets sharing a ``camp`` are already connected."""
        level = F.floor(
            F.log(_BAND_MARGIN / float(self._shingling.threshold), "n_shingles")
        ).alias("level")
        known_component = (
            F.col("camp")
            if "camp" in classes.columns
            else F.lit(None).cast("long").alias("camp")
        )
        banded_df = classes.select(
            "class_id",
            "n_shingles",
            F.struct("neighbourhood", level, known_component).alias("band"),
        )
        num_blocks = F.ceil(self._blocks_filled()).alias("pieces")
        bands = checkpoint(
            banded_df.groupBy("band").agg(F.count("*").alias("sets"), num_blocks)
        )
        split_bands = Lookup(bands.filter(F.col("pieces") > 1).drop("sets"), ["band"])
        block_index = F.pmod(F.xxhash64("class_id"), F.coalesce("pieces", F.lit(1)))
        blocks = split_bands.join(banded_df, "left", ["class_id"]).select(
            "class_id", _block_key("band", block_index).alias("block")
        )
        return self._shingles.join(blocks.hint("shuffle_hash"), "class_id"), bands

    def _forest(self, blocks: DataFrame, tiles: DataFrame) -> DataFrame:
        shingling = self._shingling
        return map_tiles(
            blocks,
            tiles,
            lambda *args: Tile(*args, shingling).forest(),
            FOREST_SCHEMA,
            "class_id",
        )

    def _per_document(self, classes: DataFrame, **defaults: Column) -> DataFrame:
        """Join the class columns named in ``defaults`` onto documents, filling nulls with the given values."""
        defaults = {"class_id": F.col("doc_id")} | defaults
        joined_df = salted_join(
            self._documents,
            classes.select("digest", *defaults),
            "digest",
            "doc_id",
            "left",
        )
        coalesced_cols = (
            F.coalesce(name, default).alias(name) for name, default in defaults.items()
        )
        return checkpoint(joined_df.select("doc_id", "n_shingles", *coalesced_cols))


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates. See :class:`JaccardJoin`."""
    documents = deduplicate_by_key(documents, "doc_id", "text")
    clusters = JaccardJoin(documents, width, threshold).components()
    duplicates = clusters.filter(F.col("doc_id") != F.col("component_id")).select(
        F.col("doc_id").alias("later_id")
    )
    return documents.join(
        duplicates.hint("shuffle_hash"),
        documents["doc_id"] == duplicates["later_id"],
        "left_anti",
    )
