"""Save and load a classifier as a self-contained directory with checksums.

    vectorizer/terms.json     vocabulary and IDF
    classifier/classes.json   class order, product classes and training settings
    classifier/forest/        the trees, in MLlib's format
    manifest.json             the MD5 of every file above; written last

The vectorizer and classifier can each be exported as an archive, whose MD5 is that artifact's
checksum.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass
from zipfile import BadZipFile, ZipFile, ZipInfo

from py4j.protocol import Py4JJavaError
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import SparkSession

from textgate.errors import BundleError
from textgate.model.classifier import ForestSettings, TextClassifier
from textgate.model.vectorizer import WordVectorizer
from textgate.operators.release import MODEL_ARTIFACTS
from textgate.sources import files
from textgate.sources.reports import ReportStore

TERMS = "vectorizer/terms"
CLASSES = "classifier/classes"
FOREST = "classifier/forest"
MANIFEST = "manifest"


@dataclass(frozen=True)
class Bundle:
    """A bundle's path and the checksums of its two artifacts, as recorded in the registry."""

    path: str
    vectorizer_md5: str
    classifier_md5: str


def save_bundle(spark: SparkSession, classifier: TextClassifier, path: str) -> Bundle:
    """Write a bundle to a new directory."""
    store = ReportStore.create(spark, path)
    store.write_record(TERMS, asdict(classifier.vectorizer))
    store.write_record(
        CLASSES,
        {
            "classes": classifier.classes,
            "class_mapping": classifier.class_mapping,
            "settings": asdict(classifier.settings),
        },
    )
    classifier.forest.save(store.path(FOREST))
    return _write_manifest(store)


def verify_bundle(spark: SparkSession, path: str) -> Bundle:
    """Raise `BundleError` unless the bundle's files and checksums exactly match its manifest."""
    store = ReportStore(spark, str(path))
    try:
        manifest = store.read_record(MANIFEST)
        contents = {} if manifest is None else _read_files(store)
    except (Py4JJavaError, ValueError) as error:
        raise BundleError(f"The bundle at {path} cannot be read") from error
    if manifest is None:
        raise BundleError(f"There is no complete bundle at {path}")
    checksums = _hash_files(contents)
    mismatched = sorted(
        name
        for name in manifest | checksums
        if manifest.get(name) != checksums.get(name)
    )
    if mismatched:
        raise BundleError(
            f"Missing or altered in the bundle at {path}: {', '.join(mismatched)}"
        )
    return _bundle_from_contents(store, contents)


def load_bundle(spark: SparkSession, bundle: Bundle | str) -> TextClassifier:
    """Verify and load a bundle. If a `Bundle` is passed, its checksums must also match."""
    path = bundle.path if isinstance(bundle, Bundle) else str(bundle)
    verified_bundle = verify_bundle(spark, path)
    if isinstance(bundle, Bundle) and verified_bundle != bundle:
        raise BundleError(f"The bundle at {path} is not the one that was recorded")
    store = ReportStore(spark, path)
    metadata = store.read_record(CLASSES)
    return TextClassifier(
        WordVectorizer(**store.read_record(TERMS)),
        RandomForestClassificationModel.load(store.path(FOREST)),
        tuple(metadata["classes"]),
        metadata["class_mapping"],
        ForestSettings(**metadata["settings"]),
    )


def archive_parts(spark: SparkSession, bundle: Bundle) -> dict[str, bytes]:
    """Return the vectorizer and classifier as separate in-memory ZIP archives."""
    return _build_archives(_read_files(ReportStore(spark, bundle.path)))


def restore_bundle(spark: SparkSession, archives: Iterable[bytes], path: str) -> Bundle:
    """Extract archives from `archive_parts` into a new directory that `load_bundle` can load."""
    store = ReportStore.create(spark, path)
    try:
        zip_files = [ZipFile(io.BytesIO(archive)) for archive in archives]
        contents = {
            name: archive.read(name)
            for archive in zip_files
            for name in archive.namelist()
        }
    except BadZipFile as error:
        raise BundleError("A model file is not an archive of a bundle") from error
    if any(".." in name.split("/") for name in contents):
        raise BundleError("A model file names a path outside its bundle")
    for name, content in contents.items():
        files.write_bytes(spark, store.path(name), content)
    return _write_manifest(store)


def _write_manifest(store: ReportStore) -> Bundle:
    contents = _read_files(store)
    store.write_record(MANIFEST, _hash_files(contents))
    return _bundle_from_contents(store, contents)


def _read_files(store: ReportStore) -> dict[str, bytes]:
    """Read all files except the manifest. Their size depends on the settings, not the corpus."""
    names = sorted(
        set(files.list_files(store.spark, store.root)) - {f"{MANIFEST}.json"}
    )
    return {name: files.read_bytes(store.spark, store.path(name)) for name in names}


def _hash_files(contents: Mapping[str, bytes]) -> dict[str, str]:
    return {
        name: hashlib.md5(content).hexdigest() for name, content in contents.items()
    }


def _build_archives(contents: Mapping[str, bytes]) -> dict[str, bytes]:
    """Build one ZIP per artifact, uncompressed and with fixed timestamps for reproducibility."""
    buffers = {artifact: io.BytesIO() for artifact in MODEL_ARTIFACTS}
    for artifact, buffer in buffers.items():
        with ZipFile(buffer, "w") as archive:
            for name, content in contents.items():
                if name.startswith(f"{artifact}/"):
                    archive.writestr(ZipInfo(name), content)
    return {artifact: buffer.getvalue() for artifact, buffer in buffers.items()}


def _bundle_from_contents(store: ReportStore, contents: Mapping[str, bytes]) -> Bundle:
    checksums = _hash_files(_build_archives(contents))
    return Bundle(store.root, checksums["vectorizer"], checksums["classifier"])
