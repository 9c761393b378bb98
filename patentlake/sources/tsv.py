"""The tab-separated text dialect of the published outputs.

* tab between fields, a header line, ``\\n`` between records, UTF-8;
* a field is quoted only when it holds a tab, a line break or a double quote, and inner
  quotes are doubled;
* null and the empty string are both written as an empty field, and both read back null;
* values are never trimmed.

Spark's CSV writer and reader implement the dialect with the options below; the default
options would escape quotes with backslashes and trim values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

WRITE_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "quoteAll": "false",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def write_tsv(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as a folder of TSV part files in the output dialect."""
    df.write.mode(mode).partitionBy(*partition_by).options(**WRITE_OPTIONS).csv(path)


def read_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read TSV written in the output dialect; every column is text, bound by header name.

    Records may span lines (quoted line breaks), so each file is parsed by one task.
    """
    return spark.read.options(**READ_OPTIONS).csv(path)
