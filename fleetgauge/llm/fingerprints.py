"""Document fingerprinting by winnowing. Uses only column expressions, so no shuffle is needed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.columns import null_to_empty
from fleetgauge.llm.winnowing import winnow

# Cap the token length so that text written without spaces still yields many tokens.
_TOKEN_PATTERN = r"\S{1,24}"


def fingerprint(text: Column | str, k: int = 4, window: int = 5) -> Column:
    """Compute a text's fingerprint as an array of ``(position, hash)`` for the selected token ``k``-grams.

    A token is a run of up to 24 lowercased non-whitespace characters, and positions are zero-based token offsets.
    Texts that share ``k + window - 1`` consecutive tokens are guaranteed to share a hash, whose positions locate the
    passage in both. A shorter text has exactly one hash; a null, empty or blank text has none.
    """
    if not 1 <= k < 64 or window < 1:
        raise ValueError("k must be from 1 to 63 and the window at least 1")
    return winnow(
        F.regexp_extract_all(F.lower(null_to_empty(text)), F.lit(_TOKEN_PATTERN), 0),
        k,
        window,
    )


def fingerprint_documents(docs_df: DataFrame, k: int = 4, window: int = 5) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed from each document's full text.

    Rows are processed independently: duplicates are preserved, ids may be null, and empty input produces empty output.
    """
    return docs_df.withColumn("fingerprint", fingerprint("text", k, window))


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """Compute the Jaccard similarity of two fingerprints' hashes, from 0 to 1. Two empty fingerprints score 1."""
    intersection_size = F.size(F.array_intersect(first["hash"], second["hash"]))
    return F.coalesce(
        F.try_divide(
            intersection_size, F.size(F.array_union(first["hash"], second["hash"]))
        ),
        F.lit(1.0),
    )


def format_fingerprint(entries: Column) -> Column:
    """Format a fingerprint as comma-separated ``position:hash`` pairs, with the hashes in hexadecimal."""
    pairs = F.transform(
        entries,
        lambda entry: F.concat(
            entry["position"].cast("string"), F.lit(":"), F.hex(entry["hash"])
        ),
    )
    return F.array_join(pairs, ",")
