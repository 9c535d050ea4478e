"""Finds the licence of files from notices in them or in the directories above them.

A file without a notice of its own takes the licence of the nearest directory above it that holds a
licence file. What :mod:`embudo.llm.license_notices` doesn't recognise is ``unknown``: a licence file
without a known notice, with all that takes its licence from it, and a file that claims or grants rights
in other words. Neither takes a licence from further up.

Odd input: a null text has no notice; a null path inherits nothing; of equally similar licences the first
by name counts; repeated rows get equal results; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embudo.llm.license_notices import SPEAKS, claims_rights, recognise
from embudo.llm.words import small_batches, texts_of
from embudo.session import materialise

LICENSE_FILE = "(?i)^(licen[cs]e|copying)(\\.[a-z]+)?$"
UNKNOWN = "unknown"


def own_notices(files: DataFrame) -> DataFrame:
    """(path, license, similarity) per row of (path, text), from the notices in each file alone."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = []
            for text in texts_of(batch).to_pylist():
                name, similarity = recognise(text)
                found.append((name or (UNKNOWN if claims_rights(text) else None), similarity))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=["path", "license", "similarity"])

    spoken = F.when(F.rlike("text", F.lit(SPEAKS)), F.col("text")).alias("text")
    return files.select("path", spoken).mapInArrow(read, "path string, license string, similarity double")


def resolve(files: DataFrame, path: str = "path", text: str = "text") -> DataFrame:
    """(path, license, similarity, inherited_from) per row; the last is the directory that gave the licence."""
    own = own_notices(files.select(F.col(path).alias("path"), F.col(text).alias("text")))
    is_license = F.rlike(F.substring_index("path", "/", -1), F.lit(LICENSE_FILE))
    own = materialise(own.select("path", F.when(is_license, F.coalesce("license", F.lit(UNKNOWN))).otherwise(F.col("license")).alias("license"),
                                 "similarity", F.regexp_replace("path", "/?[^/]*$", "").alias("folder"), is_license.alias("is_license")))
    # a recognised licence counts before an unknown one beside it
    granted = (own.where("is_license").groupBy(F.col("folder").alias("above"))
               .agg(F.min(F.struct(-F.coalesce("similarity", F.lit(0.0)), "license")).alias("best"))
               .select("above", F.col("best.license").alias("granted")))
    folders = own.select("folder").distinct().where("folder is not null")
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(
        n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above")))
    nearest = (folders.select("folder", F.explode(above).alias("a")).select("folder", "a.*").join(granted, "above")
               .groupBy("folder").agg(F.max(F.struct("depth", "above", "granted")).alias("near")))
    return (own.join(nearest, "folder", "left")
            .select("path", F.coalesce("license", "near.granted").alias("license"), "similarity",
                    F.when(F.col("license").isNull(), F.col("near.above")).alias("inherited_from")))
