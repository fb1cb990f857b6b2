"""Parse tree ensembles saved as ``name=value`` text into tree and node tables.

Each file has a header with ``feature_names``, followed by one block of parallel arrays per tree. Split 0 is the root;
a negative child index ``c`` refers to leaf ``-c - 1``.
"""

import re
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.runtime import create_small_df
from panelkit.sources import files

_SCHEME_AND_HOST = "^[^/]*:(//[^/]*)?"

# Missing-value handling for each decision_type of a numeric split.
_MISSING_VALUE_RULES = {2: "zero", 8: "right", 10: "left"}

# Array fields of a tree block and their element types.
_TREE_ARRAY_TYPES = {
    "split_feature": "int",
    "split_gain": "double",
    "threshold": "double",
    "decision_type": "int",
    "left_child": "int",
    "right_child": "int",
    "leaf_value": "double",
    "leaf_count": "bigint",
    "internal_value": "double",
    "internal_count": "bigint",
}


def read_model_folder(spark: SparkSession, model_dir: str) -> DataFrame:
    """Read one row per ``.txt`` file under ``model_dir``, using each file's subdirectory as its experiment name."""
    files_df = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter="*.txt")
        .load(model_dir)
    )
    # Spark's scan skips empty files, but they must be reported too, so take the paths from the file listing.
    listing = ({"path": unquote(urlsplit(uri).path)} for uri in files_df.inputFiles())
    contents_df = files_df.withColumn(
        "path", F.regexp_replace("path", _SCHEME_AND_HOST, "")
    )
    root = re.sub(_SCHEME_AND_HOST, "", files.qualify_path(spark, model_dir)).rstrip(
        "/"
    )
    file_name = F.substr("path", F.lit(len(root) + 2))
    return (
        create_small_df(spark, listing, "path string")
        .join(contents_df, "path", "left")
        .select(
            file_name.alias("file_name"),
            F.regexp_extract(file_name, "([^/]*)/[^/]*$", 1).alias("experimento"),
            F.col("content").cast("string").alias("model_text"),
        )
    )


def _has_line(text: Column, pattern: str) -> Column:
    return text.rlike(f"(?md)^{pattern}$")


def _entry(text: Column, name: str) -> Column:
    return F.regexp_extract(text, f"(?md)^{name}=(.*)$", 1)


def _entries(text: Column, name: str, dtype: str) -> Column:
    return F.array_remove(F.split(_entry(text, name), " "), "").cast(f"array<{dtype}>")


def file_status() -> Column:
    """Classify a file as ``incomplete`` (empty or truncated), ``categorical`` (categorical splits) or ``usable``."""
    text = F.col("model_text")
    return (
        F.when(text.isNull() | ~_has_line(text, "end of trees"), "incomplete")
        .when(_has_line(text, "num_cat=(?!0$).*"), "categorical")
        .otherwise("usable")
    )


def unusable_files(model_files: DataFrame) -> DataFrame:
    """Return the files that the parsers in this module skip, with the reason for each."""
    return model_files.select("file_name", file_status().alias("status")).where(
        F.col("status") != "usable"
    )


def parse_trees(model_files: DataFrame) -> DataFrame:
    """Parse usable files into one row per tree, with array columns and split feature indices resolved to names."""
    trees_text = F.substring_index("model_text", "\nend of trees\n", 1)
    blocks, block = F.col("blocks"), F.col("block")
    return (
        model_files.where(file_status() == "usable")
        .select(
            "file_name", F.split(trees_text, r"\n(?=Tree=[0-9]+\n)").alias("blocks")
        )
        .withColumn("names", _entries(blocks[0], "feature_names", "string"))
        .withColumn("averaged", _has_line(blocks[0], "average_output"))
        .select(
            "file_name",
            "names",
            "averaged",
            F.explode(F.slice(blocks, 2, F.size(blocks))).alias("block"),
        )
        .select(
            "file_name",
            "names",
            "averaged",
            _entry(block, "Tree").cast("int").alias("tree_no"),
            _entry(block, "num_leaves").cast("int").alias("num_leaves"),
            *(
                _entries(block, name, dtype).alias(name)
                for name, dtype in _TREE_ARRAY_TYPES.items()
            ),
        )
        .withColumn(
            "split_feature",
            F.transform("split_feature", lambda index: F.col("names")[index]),
        )
        .drop("names")
    )


def _with_parents_and_depths(trees: DataFrame) -> DataFrame:
    """Add the ``parents`` and ``depths`` array columns, where node ``n`` is at index ``n + num_leaves``."""

    def build_edges(child_col: str) -> Column:
        return F.transform(
            child_col,
            lambda child, split: F.struct(child.alias("node"), split.alias("parent")),
        )

    def make_pointer(ancestor: Column, steps: Column) -> Column:
        return F.struct(ancestor.alias("ancestor"), steps.alias("steps"))

    def jump_pointers(pointers: Column, _: Column) -> Column:
        def advance_pointer(pointer: Column) -> Column:
            next_pointer = F.get(pointers, pointer["ancestor"] + F.col("num_leaves"))
            return make_pointer(
                next_pointer["ancestor"],
                pointer["steps"] + F.coalesce(next_pointer["steps"], F.lit(0)),
            )

        return F.transform(pointers, advance_pointer)

    root = F.array(
        F.struct(F.lit(0).alias("node"), F.lit(None).cast("int").alias("parent"))
    )
    parents = F.sort_array(
        F.concat(root, build_edges("left_child"), build_edges("right_child"))
    )["parent"]
    initial_pointers = F.transform(
        "parents", lambda parent: make_pointer(parent, parent.isNotNull().cast("int"))
    )
    iterations = F.sequence(F.lit(0), F.ceil(F.log2("num_leaves")))
    depths = F.aggregate(iterations, initial_pointers, jump_pointers)["steps"]
    return trees.withColumn("parents", parents).withColumn("depths", depths)


def parse_nodes(model_files: DataFrame) -> DataFrame:
    """Parse usable files into one row per node. Splits are numbered from 0 and leaf ``k`` is node ``-k - 1``."""
    node = F.col("node")
    num_leaves = F.col("num_leaves")

    def get_split_field(name: str) -> Column:
        return F.get(name, node)

    def get_leaf_field(name: str) -> Column:
        return F.get(name, -node - 1)

    missing_rules = F.map_from_arrays(
        F.lit(list(_MISSING_VALUE_RULES)), F.lit(list(_MISSING_VALUE_RULES.values()))
    )
    nodes = _with_parents_and_depths(parse_trees(model_files)).withColumn(
        "node", F.explode(F.sequence(-num_leaves, num_leaves - 2))
    )
    return nodes.select(
        "file_name",
        "tree_no",
        node,
        F.get("parents", node + num_leaves).alias("parent"),
        F.get("depths", node + num_leaves).alias("depth"),
        get_split_field("split_feature").alias("feature"),
        get_split_field("threshold").alias("threshold"),
        get_split_field("split_gain").alias("gain"),
        get_split_field("left_child").alias("left_child"),
        get_split_field("right_child").alias("right_child"),
        missing_rules[get_split_field("decision_type")].alias("missing_rule"),
        F.coalesce(
            get_split_field("internal_count"), get_leaf_field("leaf_count")
        ).alias("n_rows"),
        F.coalesce(
            get_split_field("internal_value"), get_leaf_field("leaf_value")
        ).alias("node_value"),
        "averaged",
    )
