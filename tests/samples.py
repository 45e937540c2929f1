"""Small test tables that cover edge cases. All texts, names and hashes are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.brute_force import CLASSES
from textgate.model.classifier import ForestSettings
from textgate.sources.tables import PUBLISHED_COLUMNS, SCHEMAS, create_literal_table

CORPUS_SCHEMA = "row_pos bigint, " + ", ".join(
    f"{n} {k}" for n, k in PUBLISHED_COLUMNS.items()
)
# One hour before the daylight saving transition in the test session's time zone.
START_TIME = datetime(2026, 3, 8, 1)
CANARIES = ["planted (a+b)? 100% [x]", "planted_é \\d", "zq"]
# One synthetic complaint per class, ordered from low to high.
SYMPTOMS = ["mild itch", "lasting fever", "crushing pain"]
SMALL_FOREST = ForestSettings(
    trees=5, max_depth=3, feature_share=0.5, hashed_features=4
)
EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    "",
    " \t\n\u00a0\u2003",
    "a",
    "A  a",
    "ꀀꀁꀂ",
    "HIGH fever, high-grade",
    "slow thigh, low_x çlow low\u0301 𝐀low 2low",
    "🤒low\u00a0mood medium.",
    'say "hi", \\ then\r\nleave\rnow\n',
    "x" * 700,
    "word order matters little",
    "Little\tMATTERS order word ",
]


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows using the schema of the named warehouse table."""
    return create_literal_table(
        spark, rows, CORPUS_SCHEMA if name == "complaints" else SCHEMAS[name]
    )


def make_corpus(
    spark: SparkSession,
    texts: Sequence[str | None],
    labels: Sequence[str | None] = CLASSES,
) -> DataFrame:
    """Create a corpus with zero-based row positions and labels assigned round-robin."""
    rows = [(i, 100 + i, text, labels[i % len(labels)]) for i, text in enumerate(texts)]
    schema = "row_pos bigint, id bigint, patient_text_en string, urgency string"
    return create_literal_table(spark, rows, schema)


def generate_words(rng: random.Random, count: int) -> list[str]:
    syllables = ["".join(pair) for pair in product("bdfgklmnprstvz", "aeiou")]
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def generate_edge_case_texts(seed: int = 1) -> list[str | None]:
    """Generate unrelated texts, duplicates, an edit chain, near-duplicates and templated texts."""
    rng = random.Random(seed)
    words = generate_words(rng, 200)
    chain, base_words, template = (rng.sample(words, size) for size in (45, 30, 20))
    texts = [" ".join(rng.choices(words, k=rng.randint(2, 30))) for _ in range(70)]
    texts += [" ".join(chain[start : start + 25]) for start in range(20)]
    texts += [" ".join([*base_words, word]) for word in rng.sample(words, 50)]
    texts += [" ".join(template + rng.sample(words, 3)) for _ in range(12)]
    texts += rng.choices(texts, k=15) + texts[:1] * 12 + EDGE_CASE_TEXTS
    rng.shuffle(texts)
    return texts


class EdgeCaseWarehouse:
    """Generates random rows over small value ranges so tables have nulls, ties and duplicates."""

    def __init__(self, seed: int) -> None:
        self.seed, self.rng = seed, random.Random(seed)
        file_specs = product(("data", "models"), range(4))
        self.files = {
            f"{folder}/{size}.bin": bytes(size) for folder, size in file_specs
        }
        self.files |= {
            "data/empty.csv": b"",
            "data/a b.csv": b'\xef\xbb\xbf"urgency",patient_text_en,x,x,\r\nlow,\xc3',
            "data/renamed.csv": b"id,Urgency,patient_text_en",
        }

    def write(self, spark: SparkSession, output_dir: Path, empty: bool = False) -> str:
        """Write every table as Parquet, with no rows if `empty` is set."""
        for name in ("complaints", *SCHEMAS):
            rows = [] if empty else list(getattr(self, name)())
            self.rng.shuffle(rows)
            pq.write_table(
                table(spark, name, rows).toArrow(), output_dir / f"{name}.parquet"
            )
        return str(output_dir)

    def pick(self, *values: object) -> object:
        return self.rng.choice(values)

    def mostly(
        self, default: object, *outliers: object, chance: float = 0.15
    ) -> object:
        return self.pick(None, *outliers) if self.rng.random() < chance else default

    def moment(self) -> datetime:
        return START_TIME + timedelta(
            days=self.pick(0, 0, 0, 40), minutes=20 * self.rng.randrange(9)
        )

    def md5(self, path: str) -> str | None:
        checksum = hashlib.md5(self.files.get(path, b"gone")).hexdigest()
        return self.mostly(self.pick(checksum, checksum.upper()), "0" * 32, " ")

    def repeat(self, *row: object) -> list[tuple]:
        return [row] * self.pick(1, 1, 1, 2, 3)

    def complaints(self) -> Iterator[tuple]:
        for index, text in enumerate(generate_edge_case_texts(self.seed)):
            yield (
                3 * index - 30,
                self.mostly(self.rng.randrange(150)),
                text,
                None,
                "ی",
                self.mostly(self.pick(*CLASSES), "", "HIGH", "low "),
                self.mostly(self.pick(None, "adult", "Adult", "é"), "", "tiny"),
                None,
                self.pick("", " ", "𝐀", "ｚ"),
                None,
                self.mostly(self.rng.randrange(-3, 10)),
                self.mostly(self.rng.uniform(35, 41), float("nan")),
                self.mostly(self.pick("train", "train", "validation", "test"), "Train"),
            )

    def documents(self) -> Iterator[tuple]:
        for index, text in enumerate(generate_edge_case_texts(self.seed + 1)):
            yield index, text, self.pick(None, "en", "de"), None, None

    def pages(self) -> Iterator[tuple]:
        yield from [(1, None, None), (2, "https://example.org/", "<p>text")]

    def benchmark(self) -> Iterator[tuple]:
        return enumerate(EDGE_CASE_TEXTS)

    def pair_reviews(self) -> Iterator[tuple]:
        for review_id in range(160):
            source = self.rng.randrange(-36, 150, 3)
            neighbor = source + self.pick(0, 1, 3, -3, 3, -3, 6, -6)
            verdict = self.mostly(
                self.pick("copy", "copy", "distinct"), "unsure", "Copy"
            )
            yield from self.repeat(review_id, source, neighbor, verdict, self.moment())

    def stored_files(self) -> Iterator[tuple]:
        return ((path, content, START_TIME) for path, content in self.files.items())

    def file_pointers(self) -> Iterator[tuple]:
        license_options = ["CC BY 4.0", "CC BY-SA 4.0", "CC BY 4.0", None, " ", "other"]
        for pointer_id in range(24):
            path = self.pick(*self.files, "data/gone.csv")
            size = self.mostly(len(self.files.get(path, b"")), 99)
            origin = self.mostly("catalogue", "", "\u00a0")
            version = self.mostly("v1", " ")
            licenses = self.mostly(
                self.rng.sample(license_options, self.rng.randrange(4))
            )
            yield pointer_id, path, self.md5(
                path
            ), size, origin, version, licenses, self.moment()

    def training_runs(self) -> Iterator[tuple]:
        pairs = product([None, *CANARIES], repeat=2)
        entries = [
            None,
            *({"name": name, "content": content} for name, content in pairs),
        ]
        for run_id in range(1, 10):
            paths = [
                self.mostly(f"models/{part}.bin", "gone", chance=0.05)
                for part in (1, 2)
            ]
            artifact_fields = [
                item for path in paths for item in (path, self.md5(path))
            ]
            entry_lists = [
                self.mostly(self.rng.sample(entries[:5], 2), [], entries)
                for _ in range(2)
            ]
            status = self.pick(*["finished"] * 6, "failed")
            yield run_id, self.moment(), status, self.md5(
                "data/3.bin"
            ), *artifact_fields, *entry_lists

    def run_predictions(self) -> Iterator[tuple]:
        true_labels = {
            row[0]: row[5] for row in EdgeCaseWarehouse(self.seed).complaints()
        }
        for run_id, model in product(range(8), ("forest", "pruned_1", "pruned_2")):
            alpha = self.pick(None, 0.0, 0.1, 0.1, 0.2)
            noise = 0.2 * (run_id < 3)
            for position in range(
                -36, self.pick(30, 300, 600) if run_id < 4 else 90, 3
            ):
                split = (
                    "test" if position % 2 else self.pick(*["validation"] * 2, "other")
                )
                base_prediction = (
                    "low"
                    if run_id == 1
                    else self.mostly(true_labels.get(position), "LOW", *CLASSES)
                )
                runtimes = self.mostly(
                    ["native", "exported"], ["exported"], chance=noise
                )
                for runtime in runtimes or ["other"]:
                    prediction = self.mostly(base_prediction, "high", chance=noise)
                    yield from self.repeat(
                        run_id, model, runtime, alpha, split, position, prediction
                    )

    def bench_timings(self) -> Iterator[tuple]:
        for session_id, run_id, harness in product(
            (1, 2), range(2, 8), ("in_process", "http", "other")
        ):
            variants = self.rng.sample(
                ["original", "exported", "pruned"], self.pick(2, 3, 3, 3)
            )
            for variant in variants:
                num_calls, noise = self.pick(20, 21, 30, 41, 41, 220), self.pick(
                    0, 0, 0.1
                )
                base = 100 if variant == "original" else self.pick(90, 95, 95, 96)
                for call in range(1, num_calls + 1):
                    defaults = (
                        call,
                        "m1",
                        1,
                        base if call % 5 else 2 * base + 20 * (base < 100),
                    )
                    choices = zip(defaults, (0, "m2", 2, 10**7))
                    fields = (
                        self.mostly(default, outlier, chance=noise)
                        for default, outlier in choices
                    )
                    yield from self.repeat(
                        session_id, run_id, harness, variant, call, *fields
                    )

    def candidate_timings(self) -> Iterator[tuple]:
        return EdgeCaseWarehouse(self.seed + 1).bench_timings()

    def model_versions(self) -> Iterator[tuple]:
        for version in range(1, 6):
            hashes = [
                self.md5(path)
                for path in ("data/3.bin", "models/1.bin", "models/2.bin")
            ]
            timestamps = [
                self.mostly(self.moment()) for _ in range(self.rng.randrange(4))
            ]
            yield version, self.mostly(version, 77), START_TIME, *hashes, self.mostly(
                timestamps
            )

    def instance_starts(self) -> Iterator[tuple]:
        for instance_id in range(3, 60):
            started_at = self.moment()
            version = self.mostly(1 + instance_id % 6)
            hashes = [self.md5(path) for path in ("models/1.bin", "models/2.bin")]
            loaded_at = self.mostly(START_TIME, started_at)
            message = self.pick(None, "failed", *CANARIES)
            yield from self.repeat(
                instance_id, started_at, loaded_at, version, version, *hashes, message
            )

    def score_requests(self) -> Iterator[tuple]:
        texts = [*EDGE_CASE_TEXTS, *CANARIES * 4, " " * 5001, "🤒" * 5000, "é" * 5001]
        for request_id in range(150):
            text = self.pick(*texts)
            is_canary = text in [*CANARIES, None, ""] and self.pick(True, False)
            yield from self.repeat(request_id, self.moment(), text, is_canary)

    def request_log(self) -> Iterator[tuple]:
        for request_id in range(10, 300):
            event_time = self.moment()
            instance_id = self.pick(1, *[self.rng.randrange(50)] * 2)
            yield from self.repeat(
                request_id,
                event_time,
                event_time + timedelta(minutes=10, microseconds=self.pick(-1, 0, 1)),
                instance_id,
                self.pick(
                    "/predict", "/predict", "/health", "/Predict", f"/?q={CANARIES[0]}"
                ),
                self.pick("GET", "get"),
                self.pick(None, 200, 200, 399, 400, 503),
                self.mostly(self.rng.expovariate(0.05), 5.0, 2500.0, 9e4, 0.0, -1.0),
                self.mostly(1 + instance_id % 6, 2, 9),
                self.pick(
                    None,
                    "",
                    "PLANTED_É \\d",
                    *(f"bad text: {text}!" for text in CANARIES),
                ),
            )
        isolated_time = START_TIME - timedelta(days=90)
        yield 999, isolated_time, isolated_time, 99, "/predict", "PUT", None, None, 1, None

    def metric_scrapes(self) -> Iterator[tuple]:
        series = [("requests_total", status, None) for status in (None, 200, 400)]
        series += [("latency_bucket", None, bound) for bound in (None, 5, 10, 50)] + [
            ("up", 1, 1)
        ]
        for target, endpoint, (metric, status, bound) in product(
            (1, 2), ("/", "/zq"), series
        ):
            for minutes in self.rng.sample(range(0, 600, 20), 12):
                scrape = (
                    target,
                    START_TIME + timedelta(minutes=minutes),
                    metric,
                    endpoint,
                    "GET",
                )
                yield from self.repeat(
                    *scrape, status, bound, self.pick(None, 0, 19, 20, 20, 40)
                )
