"""Lookup tables from the CSV files in which users keep them.

Columns are found by their header, in any order; a blank may stand for a dot.  Records
with a wrong number of fields or a number that cannot be read are set aside with their
text.  Empty fields are null; all other text is kept as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpanel.schema import SCHEMAS
from adpanel.session import stored_once

#: Header of each column, by lookup table.
HEADERS = {
    "code_registry": {"DETLOC": "detloc", "Name": "name", "Address": "address", "City": "city", "State": "state"},
    "locations": {"Name": "name", "Address": "address", "City": "city", "State": "state", "Zip": "zip",
                  "Geocodio.Latitude": "latitude", "Geocodio.Longitude": "longitude"},
    "contract_files": {"name": "file_name", "type": "entry_type", "size_label": "size_label", "source": "contributor", "download_url": "download_url"},
}


def read_csv(spark: SparkSession, path: str, table: str) -> tuple[DataFrame, DataFrame]:
    """The records of a CSV file, or a folder of files with one header, with the columns of
    ``table``; and the ``record`` text of those set aside."""
    reader = spark.read.options(header=True, multiLine=True, quote='"', escape='"', encoding="UTF-8", enforceSchema=True)
    known = {header.replace(".", " ").lower(): column for header, column in HEADERS[table].items()}
    types = dict(column.split() for column in SCHEMAS[table].split(", "))
    found = [known.get(header.replace(".", " ").strip().lower()) for header in reader.csv(path).columns]
    if missing := set(known.values()) - set(found):
        raise ValueError(f"{path} lacks columns: {sorted(missing)}")
    schema = ", ".join(f"{c} {types[c]}" if c else f"`other {i}` string" for i, c in enumerate(found))
    # Stored, since a plan that reads only some columns would overlook what is wrong with the others.
    rows = stored_once(reader.options(mode="PERMISSIVE", columnNameOfCorruptRecord="__record").schema(f"{schema}, __record string").csv(path), f"csv-{table}")
    texts = {c: F.when(F.col(c) != "", F.col(c)) for c in types if types[c] == "string"}
    good = rows.where("__record is null").withColumns(texts).select(*types)
    return good, rows.where("__record is not null").select(F.col("__record").alias("record"))


def all_lookups(registry: DataFrame, locations: DataFrame, contracts: DataFrame) -> DataFrame:
    """The three lookup tables as one, each row with the ``lookup`` that it comes from."""
    contracts = contracts.withColumnRenamed("file_name", "name")
    named = [df.withColumn("lookup", F.lit(name)) for name, df in (("registry", registry), ("locations", locations), ("contracts", contracts))]
    return named[0].unionByName(named[1], True).unionByName(named[2], True)
