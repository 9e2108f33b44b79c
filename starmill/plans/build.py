"""The warehouse's layers over a folder of extracts, built on demand.

Queries answered straight from raw extracts share silver tables and surrogate
keys.  ``layers`` names them without building any: a table is cleaned or keyed
and written to the session's shared folder when a query first asks for it, with
only the tables that it needs.  Later queries of the session read what was
written, until the extracts behind it change.  Bronze stays the extracts.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.plans import gold
from starmill.plans import silver as silver_jobs
from starmill.plans.gold import Star
from starmill.sources.concurrent import run_concurrently
from starmill.sources.extracts import BRONZE_TABLES, extract_path, read_source, spread
from starmill.sources.scratch import new_scratch_dir

CUSTOMER_TABLES = ("crm_cust_info", "erp_cust_az12", "erp_loc_a101")
PRODUCT_TABLES = ("crm_prd_info", "erp_px_cat_g1v2")
EXTRACTS_BEHIND = {"dim_customers": CUSTOMER_TABLES, "dim_products": PRODUCT_TABLES, "fact_sales": BRONZE_TABLES}
# The fact isn't among them: a customer's rows have the same keys whatever their birthdates.
DATED_TABLES = ("erp_cust_az12", "dim_customers")

_BUILT: dict[Hashable, DataFrame] = {}
_LOCKS: dict[Hashable, threading.Lock] = {}


def default_as_of() -> dt.date:
    """The run date."""
    return dt.date.today()


class Tables(Mapping):
    """Tables by name, each made when it is asked for."""

    def __init__(self, names: Sequence[str], make: Callable[[str], DataFrame]):
        self._names, self._make = names, make

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        return self._make(name)

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


class Layers:
    """Bronze, silver and gold of one folder of extracts; a query takes its tables from one instance."""

    def __init__(self, spark: SparkSession, source_dir: str, as_of: dt.date, fmt: str = "parquet"):
        self._spark, self._source_dir, self._as_of, self._fmt = spark, source_dir.rstrip("/"), as_of, fmt
        self._versions: dict[tuple[str, ...], tuple] = {}
        self.bronze = Tables(BRONZE_TABLES, lambda table: read_source(spark, source_dir, table, fmt))
        self.silver = Tables(BRONZE_TABLES, lambda table: self._once("silver", table, (table,), self._cleaned))
        self.star = Star(Tables(gold.GOLD_TABLES, lambda table: self._once("gold", table, EXTRACTS_BEHIND[table], self._modelled)))

    def _version(self, extracts: tuple[str, ...]) -> tuple:
        """What tells the extracts' present files from earlier ones; no file is opened."""
        if extracts not in self._versions:
            paths = [extract_path(self._source_dir, table, self._fmt) for table in extracts]
            files = self._spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
            stamp = F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")
            self._versions[extracts] = tuple(files.agg(F.count("*"), F.sum(stamp)).first())
        return self._versions[extracts]

    def _once(self, layer: str, table: str, extracts: tuple[str, ...], make: Callable[[str], DataFrame]) -> DataFrame:
        session = self._spark.conf.get("spark.app.id", None) or id(self._spark)
        dated = self._as_of if table in DATED_TABLES else None
        key = (session, self._source_dir, self._fmt, layer, table, dated, self._version(extracts))
        with _LOCKS.setdefault(key, threading.Lock()):
            if key not in _BUILT:
                path = new_scratch_dir(self._spark, f"{layer}-{table}")
                make(table).write.parquet(path)
                _BUILT[key] = self._spark.read.parquet(path)
            return _BUILT[key]

    def _cleaned(self, table: str) -> DataFrame:
        cleaned = silver_jobs.cleaners(self.bronze, self._as_of, dt.datetime.now())[table]()
        return spread(cleaned) if table == "crm_sales_details" else cleaned

    def _modelled(self, table: str) -> DataFrame:
        if table == "fact_sales":
            sales, products, customers = run_concurrently(
                [lambda: self.silver["crm_sales_details"], lambda: self.star.products, lambda: self.star.customers]
            )
            return gold.fact_sales(spread(sales), products, customers)
        model = gold.dim_customers if table == "dim_customers" else gold.dim_products
        cleaned = run_concurrently([lambda name=name: self.silver[name] for name in EXTRACTS_BEHIND[table]])
        return model(*cleaned, stage_dir=new_scratch_dir(self._spark, f"keys-{table}"))


def layers(spark: SparkSession, source_dir: str, as_of: dt.date | None = None, fmt: str = "parquet") -> Layers:
    """The layers of ``source_dir``; what this session has built of them is read again."""
    return Layers(spark, source_dir, as_of or default_as_of(), fmt)


def star(spark: SparkSession, source_dir: str, as_of: dt.date | None = None, fmt: str = "parquet") -> Star:
    """The gold star of ``source_dir`` (see :func:`layers`)."""
    return layers(spark, source_dir, as_of, fmt).star


def forget() -> None:
    """Build every table anew when it is next asked for (written files stay)."""
    _BUILT.clear()
