"""Test data factories. All data is synthetic, including deliberately malformed values and lines."""

import csv
import hashlib
import itertools
import math
import random
from collections.abc import Iterator, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ratewright import Book
from ratewright.functions.bands import DRIVER_AGE
from ratewright.sources.schemas import RAW_CLAIMS, RAW_POLICIES, SCHEMAS
from ratewright.sources.tables import region_lookup, create_small_table

NAN, INF = math.nan, math.inf
REGIONS = ("Northmoor", "Cote-D'Ambre", "Val-de-Brume")
START = datetime(2019, 12, 1, tzinfo=UTC)

_DEFAULT_POLICY = {
    "claimnb": 0,
    "exposure": 1.0,
    "vehpower": 5,
    "vehage": 3,
    "drivage": 40,
    "bonusmalus": 50,
    "vehbrand": "B1",
    "vehgas": "Regular",
    "area": "C",
    "density": 100,
    "region": "Northmoor",
}


def policy(idpol: int | None, **overrides) -> tuple:
    """Return a raw policy row with ``overrides`` applied to the default column values."""
    return (idpol, *{**_DEFAULT_POLICY, **overrides}.values())


def change(
    record_id: int, idpol: int | None, hour: int, operation: str = "upsert", **overrides
) -> tuple:
    """Return a policy feed record for a change made ``hour`` hours after ``START``."""
    event_time = START + timedelta(hours=hour)
    values = (
        (idpol, *[None] * 11) if operation == "cancel" else policy(idpol, **overrides)
    )
    return (record_id, event_time.date(), "branch", event_time, operation, *values)


def valuation(
    record_id: int,
    claim_id: int,
    hour: float,
    amount: float | None,
    idpol: int | None = 1,
) -> tuple:
    """Return a claim feed record with event and arrival times ``hour`` hours after ``START``."""
    event_time = START + timedelta(hours=hour)
    return (
        record_id,
        event_time,
        claim_id,
        event_time,
        idpol,
        START.date(),
        amount,
        None,
    )


def accident_year_of(idpol: int) -> int:
    """Compute the accident year for a policy id without Spark."""
    bucket = int(hashlib.md5(str(idpol).encode()).hexdigest()[:8], 16) % 100
    return 2017 if bucket < 30 else 2018 if bucket < 65 else 2019


def ids_for_year(year: int, count: int) -> list[int]:
    """Return the first ``count`` policy ids that hash to the given accident year."""
    return list(
        itertools.islice(
            (n for n in itertools.count(1) if accident_year_of(n) == year), count
        )
    )


def table(spark: SparkSession, name: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return create_small_table(spark, rows, SCHEMAS[name])


def book(
    spark: SparkSession, policies: Sequence[tuple], claims: Sequence[tuple] = ()
) -> Book:
    """Create a ``Book`` from raw policy and claim rows."""
    tables = {
        "raw_policies": table(spark, "raw_policies", policies),
        "raw_claims": table(spark, "raw_claims", claims),
        "region_lookup": region_lookup(spark, REGIONS),
    }
    return Book(tables)


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_delivery(
    output_dir: Path, policies: Sequence[tuple], claims: Sequence[tuple]
) -> str:
    """Write raw policy and claim rows as the source CSV files for a build."""
    files = {
        "policies": [RAW_POLICIES.names, *policies],
        "claims": [RAW_CLAIMS.names, *claims],
    }
    for name, rows in files.items():
        (output_dir / name).mkdir(parents=True)
        with open(
            output_dir / name / "delivery.csv", "w", newline="", encoding="utf-8"
        ) as file:
            csv.writer(file).writerows(rows)
    return str(output_dir)


class _EdgeCaseGenerator:
    """Generates mostly typical values, mixed with boundary and invalid values."""

    FLEET = 77

    def __init__(self, seed: int, ids: int):
        self.random = random.Random(seed)
        self._ids = ids

    def pick(
        self, typical: Sequence, edge_cases: Sequence, edge_case_rate: float = 0.1
    ):
        return self.random.choice(
            edge_cases if self.random.random() < edge_case_rate else typical
        )

    def idpol(self) -> int | None:
        edge_cases = [self.FLEET] * 12 + [None, -4, 0, 2**63 - 1, 2**63 - 2, -(2**63)]
        return self.pick(range(1, self._ids), edge_cases, 0.4)

    def policy(self) -> tuple:
        misspelt = [
            "northmoor",
            " COTE-D'AMBRE  ",
            "\tNorthmoor",
            "\u00a0Northmoor",
            "Côte",
            "",
        ]
        unknown = ['see "note", below', "\U0001f600", "\uffee", "other"]
        return (
            self.idpol(),
            self.pick([0, 0, 1, 2], [None, -1]),
            self.pick(
                [1.0, 0.5, 0.25, 0.05, 0.002739726],
                [None, NAN, INF, -INF, 0.0, 1.01],
                0.03,
            ),
            self.pick(range(4, 8), [None, -3, 2**31 - 1]),
            self.pick([0, 1, 2, 5, 6, 10, 11, 15, 16], [None, -1, 99]),
            self.pick(
                [18, 24, 25, 34, 35, 54, 55, 74, 75, 100], [None, -5, 17, 101], 0.03
            ),
            self.pick(
                [50, 50, 51, 70, 71, 100, 101, 130, 350], [None, 0, 47, 420, 2**31 - 1]
            ),
            self.pick(["B1", "B2", "B12"], [None, "B1 ", " b2", ""]),
            self.pick(["Regular", "Diesel"], [None, "diesel", "Diesel ", "Electric"]),
            self.pick("ACF", [None, "a", "X"]),
            self.pick([1, 99, 100, 995, 27000], [None, 0, -(2**31)]),
            self.pick(REGIONS, [None, *misspelt, *unknown], 0.25),
        )

    def amount(self) -> float | None:
        typical = [
            1204.0,
            1204.0,
            0.01,
            100.5,
            self.random.randrange(1, 6_000_000) / 100,
        ]
        edge_cases = [
            None,
            NAN,
            INF,
            -INF,
            0.0,
            -50.25,
            16793.7,
            16793.71,
            33587.4,
            4075400.56,
        ]
        return self.pick(typical, edge_cases, 0.25)

    def change(self, record_id: int) -> tuple:
        operation = self.pick(["upsert"] * 5 + ["cancel"], ["UPSERT", "merge"], 0.05)
        batch_date = START.date() + timedelta(days=self.random.choice([0, 1, 2, 4, 7]))
        event_time = START - timedelta(hours=self.random.randrange(4))
        source = self.pick(["branch", "broker"], ["Broker"], 0.02)
        return (record_id, batch_date, source, event_time, operation, *self.policy())

    def valuation(self, record_id: int) -> tuple:
        midnight = datetime(2019, 1, 1, tzinfo=UTC) + timedelta(
            days=30 * self.random.randrange(12)
        )
        event_time = midnight + timedelta(
            microseconds=self.random.choice([-1, 0, 0, 1])
        )
        arrival_time = event_time + timedelta(
            hours=self.random.choice([0, 24, 25, 900])
        )
        loss_date = self.pick(
            [date(2018, 12, 31), date(2019, 1, 1), date(2019, 6, 30)],
            [None, date(2016, 2, 29), date(2031, 1, 1)],
        )
        claim_id = self.pick(range(self._ids // 2), [5], 0.3)
        note = self.pick([None], ["vitre brisée"])
        return (
            record_id,
            arrival_time,
            claim_id,
            event_time,
            self.idpol(),
            loss_date,
            self.amount(),
            note,
        )

    def lines(self, columns: Sequence[str], rows: Sequence[tuple]) -> Iterator[tuple]:
        """Yield rows as lines of three CSV files with shuffled columns; the last header is invalid."""
        for file_id in range(3):
            order = self.random.sample(range(len(columns)), len(columns))
            header = ",".join(columns[n].upper() for n in order) + (
                "_2" if file_id == 2 else ""
            )
            yield (file_id, 1, header)
            for line_no, row in enumerate(rows[file_id::3], 2):
                line = ",".join(_csv_field(row[n]) for n in order)
                yield (
                    file_id,
                    line_no,
                    self.pick([line], ["", header, f"{line},x", "7"], 0.05),
                )


def _csv_field(value: object) -> str:
    if isinstance(value, str):
        return '"' + value.replace('"', '""') + '"'
    return "NA" if value is None else str(value)


def make_edge_case_tables(seed: int = 1, ids: int = 300) -> dict[str, list[tuple]]:
    """Generate small input tables with ties, nulls, NaNs, extreme values and a skewed policy id."""
    generator = _EdgeCaseGenerator(seed, ids)
    policies = [generator.policy() for _ in range(2 * ids)]
    claims = [(generator.idpol(), generator.amount()) for _ in range(ids)]
    changes = [generator.change(n) for n in range(ids)]
    redelivered = [
        (ids + n, date(2019, 12, 8), *row[2:]) for n, row in enumerate(changes[::5])
    ]
    return {
        "raw_policies": policies + policies[::7],
        "raw_claims": claims + claims[::7],
        "policy_file_lines": list(generator.lines(RAW_POLICIES.names, policies)),
        "claim_file_lines": list(generator.lines(RAW_CLAIMS.names, claims)),
        "policy_feed": changes + redelivered,
        "claim_feed": [generator.valuation(n) for n in range(2 * ids)],
        "region_lookup": [(name.lower(), name) for name in REGIONS],
        "tariff_factors": [
            ("base", "all", 400.0),
            ("age_band", "1_18-24", 1.5),
            ("bm_band", "4_101+", 2.0),
            ("area", "A", 0.9),
            ("veh_gas", "Diesel", 1.05),
            ("region", "Northmoor", 1.1),
        ],
        "proposed_tariff": [
            ("base", "all", 411.0),
            ("age_band", "1_18-24", 1.27),
            ("bm_band", "4_101+", 2.31),
            ("veh_gas", "Electric", 0.83),
        ],
        "rate_appetite": [
            ("Northmoor", "1_18-24", 0.05),
            ("Val-de-Brume", "7_75+", 0.3),
        ],
    }


def make_many_region_tables(num_regions: int = 3000) -> dict[str, list[tuple]]:
    """Generate input tables with five policies, a tariff factor and rate limits for each region."""
    rng = random.Random(2)
    names = [f"District-{n}" for n in range(num_regions)]
    policies = [
        policy(n, drivage=rng.randrange(18, 90), area=rng.choice("ACF"), region=name)
        for n, name in enumerate(names * 5)
    ]
    claim_policy_ids = rng.choices(range(len(policies)), k=len(policies))
    return {
        "raw_policies": policies,
        "raw_claims": [
            (idpol, float(rng.randrange(100, 3000))) for idpol in claim_policy_ids
        ],
        "region_lookup": [(name.lower(), name) for name in names],
        "tariff_factors": [
            ("base", "all", 400.0),
            *(("region", name, 1.1) for name in names),
        ],
        "rate_appetite": [
            (name, band, 0.1) for name in names for band in DRIVER_AGE.labels()
        ],
    }
