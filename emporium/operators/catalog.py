"""Catalog: uploaded CSV lines, their validation, the whole-file import, the
category registry and product search.

An upload is a headerless CSV file whose lines read ``categories,name,price``
with categories joined by ``|``. Lines arrive as rows ``(file, line_no, text)``.
A file is imported entirely or not at all, files in ascending path order: a
file is rejected by its first failing line, where a line fails for too few
fields, a bad price, or a name (ignoring case) already in the catalog or added
by an earlier accepted file.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.money import parse_price
from emporium.functions.text import (csv_field, csv_raw_fields, like_contains_pattern,
                                     strip_trailing_cr, text_key)
from emporium.operators.numbering import with_row_numbers

#: Rows of undecided files from which on one task settles them faster than a turn over all executors.
FEW_ROWS = 50_000

_log = logging.getLogger(__name__)


# ---------------------------------------------------------------- parsing

def parse_catalog_lines(lines: DataFrame) -> DataFrame:
    """Split each upload line into CSV fields and parse the price.

    Columns: file, line_no, n_fields, categories_raw, name, price_raw, price.
    """
    raw = csv_raw_fields(strip_trailing_cr(F.col("text")))
    parsed = lines.select("file", "line_no", raw.alias("_raw"))
    return parsed.select(
        "file", "line_no",
        F.size("_raw").cast("int").alias("n_fields"),
        csv_field(F.col("_raw"), 0).alias("categories_raw"),
        csv_field(F.col("_raw"), 1).alias("name"),
        csv_field(F.col("_raw"), 2).alias("price_raw"),
    ).withColumn("price", parse_price(F.col("price_raw")))


def split_categories(categories_raw: Column) -> Column:
    """Category tokens of a field: split on every pipe, empty tokens and repeats kept."""
    return F.split(categories_raw, r"\|", -1)


def category_tokens(parsed: DataFrame) -> DataFrame:
    """One row per category token of every line with at least three fields."""
    return (parsed.where(F.col("n_fields") >= 3)
            .select("file", "line_no", F.posexplode(split_categories(F.col("categories_raw")))
                    .alias("pos", "category"))
            .withColumn("pos", F.col("pos").cast("int")))


# ---------------------------------------------------------------- validation

def _join_on_name_key(lines: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Join lines (with ``name_key``) to a one-row-per-key table.

    Lines without a name get a spreading second key, so they do not all land
    in the partition of the null key.
    """
    spread = F.when(F.col("name_key").isNull(), F.xxhash64("file", "line_no")).otherwise(F.lit(0))
    left = lines.withColumn("_spread", spread)
    right = keys.withColumn("_spread", F.lit(0).cast("bigint"))
    return left.join(right, ["name_key", "_spread"], how).drop("_spread")


def stored_name_keys(products: DataFrame) -> DataFrame:
    return products.select(text_key("name").alias("name_key")).distinct().withColumn("stored", F.lit(True))


def name_taken(name: Column) -> Column:
    return F.concat(F.lit("Product "), name, F.lit(" already exists."))


def line_error(n_fields: Column, price: Column, name: Column, clash: Column, line_no: Column) -> Column:
    """The first failing check of a catalog line, else null."""
    return (F.when(n_fields < 3, F.format_string("Incorrect number of values on line %d.", line_no))
            .when(price.isNull(), F.format_string("Incorrect price on line %d.", line_no))
            .when(clash, name_taken(name)))


def validate_lines(parsed: DataFrame, products: DataFrame) -> DataFrame:
    """Every parsed line with ``name_key``, ``stored`` (the name is in the
    catalog) and ``error`` from checks against the stored catalog only."""
    keyed = parsed.withColumn("name_key", text_key("name"))
    joined = (_join_on_name_key(keyed, stored_name_keys(products), "left")
              .withColumn("stored", F.coalesce(F.col("stored"), F.lit(False))))
    return joined.withColumn("error", line_error(F.col("n_fields"), F.col("price"), F.col("name"),
                                                 F.col("stored"), F.col("line_no")))


def first_error_per_file(lines: DataFrame) -> DataFrame:
    """(file, error): the error of the file's first failing line, null when none fails."""
    return lines.groupBy("file").agg(
        F.min_by("error", F.when(F.col("error").isNotNull(), F.col("line_no"))).alias("error"))


# ---------------------------------------------------------------- import

def _materialized(df: DataFrame) -> DataFrame:
    """``df`` kept and computed now, so that joins with it are planned by its real size."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    df.count()
    return df


def shared_names(lines: DataFrame) -> DataFrame:
    """The name keys that lines of more than one file have."""
    return (lines.where(F.col("name_key").isNotNull()).groupBy("name_key")
            .agg(F.min("file").alias("_first"), F.max("file").alias("_last"))
            .where(F.col("_first") < F.col("_last")).select("name_key"))


def _settle_in_order(rows: list[tuple[str, str]]) -> list[str]:
    """The accepted files of a few ``(file, name_key)`` rows, one file after the other."""
    taken: set[str] = set()
    accepted = []
    for file, keys in groupby(sorted(rows), key=lambda row: row[0]):
        keys = {key for _, key in keys}
        if taken.isdisjoint(keys):
            taken |= keys
            accepted.append(file)
    return accepted


def settle_contested_files(membership: DataFrame, few_rows: int = FEW_ROWS) -> DataFrame:
    """Decide which files are accepted when processed in path order.

    ``membership`` holds distinct ``(name_key, file)`` of files that pass every
    check on their own. A file is accepted when no earlier accepted file shares
    a name key with it. Files sharing no key with any other file are accepted at
    once. The rest are settled in turns: a file that comes first for every one
    of its keys is accepted, and all others with such a key are rejected. Each
    turn carries only what is still undecided, never pairs of files, and is
    stored in the checkpoint folder. The first undecided file is always decided,
    so this ends. Once ``few_rows`` rows or fewer are left, as at the end of a long
    chain of files, they are settled one after the other on the driver.
    Returns (file, accepted).
    """
    key_files = membership.groupBy("name_key").agg(F.count(F.lit(1)).alias("_files"))
    contested_keys = key_files.where(F.col("_files") >= 2).select("name_key")
    undecided = membership.join(contested_keys, "name_key").select("file", "name_key").checkpoint()
    contested = undecided.select("file").distinct()
    accepted, turns = [], 0
    while undecided.count() > few_rows:
        turns += 1
        first = undecided.groupBy("name_key").agg(F.min("file").alias("first"))
        leads = (undecided.join(first, "name_key").groupBy("file").agg(F.bool_and(F.col("first") == F.col("file")).alias("leads"))
                 .where("leads").select("file").checkpoint())
        accepted.append(leads)
        gone = undecided.join(undecided.join(leads, "file", "left_semi").select("name_key"), "name_key", "left_semi").select("file")
        undecided = undecided.join(gone.distinct(), "file", "left_anti").checkpoint()
    rest = [(file,) for file in _settle_in_order([tuple(row) for row in undecided.collect()])]
    winners = reduce(DataFrame.unionByName, accepted, membership.sparkSession.createDataFrame(rest, "file string"))
    _log.info("settled contested catalog files in %d turns and %d files at the end", turns, len(rest))
    settled = contested.join(winners.withColumn("accepted", F.lit(True)), "file", "left")
    return (membership.select("file").distinct().join(contested, "file", "left_anti").withColumn("accepted", F.lit(True))
            .unionByName(settled.select("file", F.coalesce("accepted", F.lit(False)).alias("accepted"))))


@dataclass
class CatalogImport:
    """Results of one import: per-file verdicts and the tables to append."""
    verdicts: DataFrame      # file, error, new_products
    new_products: DataFrame  # product_id, name, price
    new_links: DataFrame     # product_id, category
    new_categories: DataFrame  # category (first spelling of a key not known before)
    quarantine: DataFrame    # file, error
    cached: list             # intermediate frames to unpersist once the outputs are written


def import_catalog(lines: DataFrame, products: DataFrame, links: DataFrame,
                   start_id: int | None = None) -> CatalogImport:
    """Import upload files wholly or not at all, in ascending path order.

    ``start_id`` is the first id for new products; by default it follows the
    current maximum product id.
    """
    parsed = parse_catalog_lines(lines)
    checked = validate_lines(parsed, products).persist(StorageLevel.MEMORY_AND_DISK)
    clean_files = first_error_per_file(checked).where(F.col("error").isNull()).select("file")

    # files can only clash over names that several of them use, so only those lines are settled
    shared = _materialized(shared_names(checked))
    contested = _materialized(checked.join(shared, "name_key").select("file", "line_no", "name", "name_key", "error"))
    membership = contested.join(clean_files, "file", "left_semi").select("name_key", "file").distinct()
    rejected = settle_contested_files(membership).where(~F.col("accepted")).select("file")
    accepted = _materialized(clean_files.join(rejected, "file", "left_anti"))

    # earliest accepted file per name key: names it adds block later files
    owners = (contested.join(accepted, "file").groupBy("name_key")
              .agg(F.min("file").alias("owner_file")))
    clashes = (contested.where(F.col("error").isNull()).join(owners, "name_key")
               .where(F.col("owner_file") < F.col("file"))
               .select("file", "line_no", name_taken(F.col("name")).alias("error")))
    errors = first_error_per_file(checked.select("file", "line_no", "error").unionByName(clashes))
    accepted_lines = checked.join(accepted, "file")
    counts = accepted_lines.groupBy("file").agg(F.count_distinct("name_key").alias("new_products"))
    verdicts = (errors.join(counts, "file", "left")
                .select("file", "error",
                        F.when(F.col("error").isNull(), F.coalesce(F.col("new_products"), F.lit(0)))
                        .otherwise(F.lit(0)).cast("bigint").alias("new_products"))
                .persist(StorageLevel.MEMORY_AND_DISK))

    # first row per name within each accepted file becomes a product
    first_line = F.min("line_no").over(Window.partitionBy("file", "name_key"))
    rows = (accepted_lines.select("file", "line_no", "name_key", "name", "price", "categories_raw", first_line.alias("_first"))
            .where(F.col("line_no") == F.col("_first")))
    if start_id is None:
        current = products.agg(F.max("product_id")).first()[0]
        start_id = (current or 0) + 1
    numbered = with_row_numbers(rows.select("file", "line_no", "name", "price", "categories_raw"),
                                [F.col("file"), F.col("line_no")], "product_id", start=start_id)
    new_products = numbered.select("product_id", "name", F.col("price").cast("decimal(18,4)"))
    tokens = numbered.select("product_id", "file", "line_no",
                             F.posexplode(split_categories(F.col("categories_raw"))).alias("pos", "category"))
    new_links = tokens.select("product_id", "category")
    known = links.select(text_key("category").alias("category_key")).distinct()
    fresh = (tokens.withColumn("category_key", text_key("category"))
             .join(known, "category_key", "left_anti")
             .groupBy("category_key")
             .agg(F.min_by("category", F.struct("file", "line_no", "pos")).alias("category")))
    quarantine = verdicts.where(F.col("error").isNotNull()).select("file", "error")
    return CatalogImport(verdicts, new_products, new_links, fresh.select("category"), quarantine,
                         [checked, shared, contested, accepted, verdicts])


def quarantine_report(quarantine: DataFrame, lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """Per uploader and upload day: rejected files, and the message of the first by path.

    ``quarantine`` has the rejected files (``file, error``). A file counts on
    the day of its earliest line. Uploader emails are compared ignoring case; if
    several rows of ``uploads`` name a file the lowest id counts, and files that
    none names have a null uploader.
    """
    days = (lines.join(quarantine, "file", "left_semi").groupBy("file")
            .agg(F.min("uploaded_at").cast("date").alias("day")))
    senders = uploads.groupBy("file").agg(F.min_by(text_key("uploader_email"), "upload_id").alias("uploader"))
    return (quarantine.join(days, "file").join(senders, "file", "left").groupBy("uploader", "day")
            .agg(F.count(F.lit(1)).alias("rejected_files"), F.min_by("error", "file").alias("first_error")))


# ---------------------------------------------------------------- catalog views

def products_with_categories(products: DataFrame, links: DataFrame) -> DataFrame:
    """One row per link of a known product, with its name and price."""
    return (links.select("product_id", "category")
            .join(products.select("product_id", "name", "price"), "product_id")
            .select("product_id", "name", "price", "category"))


def category_lists(links: DataFrame) -> DataFrame:
    """Each linked product's categories, sorted by code point, repeats kept."""
    return links.groupBy("product_id").agg(F.sort_array(F.collect_list("category")).alias("categories"))


def category_registry(links: DataFrame) -> DataFrame:
    """Known categories, one per lower-cased name, with link and product counts."""
    return links.groupBy(text_key("category").alias("category_key")).agg(
        F.min("category").alias("category"),
        F.count(F.lit(1)).alias("links"),
        F.count_distinct("product_id").alias("products"))


def duplicate_names(parsed: DataFrame, products: DataFrame) -> DataFrame:
    """Upload names that clash (ignoring case) with stored names or other lines."""
    complete = parsed.where(F.col("n_fields") >= 3).withColumn("name_key", text_key("name"))
    per_key = complete.groupBy("name_key").agg(F.count(F.lit(1)).alias("lines"),
                                               F.count_distinct("file").alias("files"))
    joined = per_key.join(stored_name_keys(products), "name_key", "left")
    stored = F.coalesce(F.col("stored"), F.lit(False))
    return (joined.where((F.col("lines") >= 2) | stored)
            .select("name_key", "lines", "files", stored.alias("stored")))


def match_links(products: DataFrame, links: DataFrame, name_term: str = "",
                category_term: str = "") -> DataFrame:
    """Links whose product name and category contain the search terms (ignoring
    case; ``%`` and ``_`` in a term are wildcards; an empty term matches all)."""
    joined = products_with_categories(products, links)
    return joined.where(text_key("name").like(like_contains_pattern(name_term))
                        & text_key("category").like(like_contains_pattern(category_term)))


def search_products(products: DataFrame, links: DataFrame, name_term: str = "",
                    category_term: str = "") -> DataFrame:
    """Products with a matching link, each with all of its categories."""
    matched = match_links(products, links, name_term, category_term).select("product_id").distinct()
    return (matched.join(products.select("product_id", "name", "price"), "product_id")
            .join(category_lists(links.join(matched, "product_id", "left_semi")), "product_id")
            .select("product_id", "name", "price", "categories"))


def search_categories(products: DataFrame, links: DataFrame, name_term: str = "",
                      category_term: str = "") -> DataFrame:
    """Distinct categories among the matching links."""
    return match_links(products, links, name_term, category_term).select("category").distinct()
