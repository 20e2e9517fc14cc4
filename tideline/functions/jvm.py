"""Loads the Java adapter that exposes JTS (bundled with Spark) as SQL functions.

The prebuilt jar is stored next to its sources, so no Java compiler is needed at runtime. After
changing a source file, rebuild the jar with ``python -m tideline.functions.jvm``.
"""

from __future__ import annotations

import hashlib
import subprocess
import tempfile
import zipfile
from pathlib import Path

import pyspark
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

JAVA_SOURCE_DIR = Path(__file__).resolve().parent / "java"
JAR_PATH = JAVA_SOURCE_DIR / "tideline-functions.jar"
DIGEST_ENTRY = "META-INF/sources.sha256"
_INSTALLED_CONF_KEY = "spark.tideline.functionsInstalled"


def install(spark: SparkSession) -> None:
    """Register the ``geom_*`` SQL functions in a running session. No-op if they are already registered."""
    if spark.conf.get(_INSTALLED_CONF_KEY, None):
        return
    add_jar(spark)
    jvm_session = spark._jsparkSession
    jvm_session.sharedState().jarClassLoader().loadClass(
        "tideline.Functions"
    ).newInstance().install(jvm_session)
    spark.conf.set(_INSTALLED_CONF_KEY, "true")


def add_jar(spark: SparkSession) -> None:
    """Add the adapter jar to the classpath of the executors and of the calling driver thread."""
    if not JAR_PATH.exists():
        build_jar()
    spark.sql(f'ADD JAR "{JAR_PATH}"')


def call(name: str, *args: Column | str) -> Column:
    """Call an adapter function, installing the adapter in the active session if needed."""
    install(SparkSession.active())
    return F.call_function(name, *args)


def sources_digest() -> str:
    """Return the SHA-256 digest of the Java sources. It is stored in the jar to detect a stale build."""
    return hashlib.sha256(
        b"".join(path.read_bytes() for path in sorted(JAVA_SOURCE_DIR.glob("*.java")))
    ).hexdigest()


def build_jar() -> None:
    """Compile the Java sources against the installed Spark and package them as a reproducible jar."""
    spark_jars = Path(pyspark.__file__).parent / "jars" / "*"
    with tempfile.TemporaryDirectory() as build_dir:
        javac_command = [
            "javac",
            "--release",
            "17",
            "-proc:none",
            "-cp",
            spark_jars,
            "-d",
            build_dir,
        ]
        subprocess.run(
            [*javac_command, *sorted(JAVA_SOURCE_DIR.glob("*.java"))], check=True
        )
        entries = {
            p.relative_to(build_dir).as_posix(): p.read_bytes()
            for p in Path(build_dir).rglob("*.class")
        }
    entries[DIGEST_ENTRY] = sources_digest().encode()
    with zipfile.ZipFile(JAR_PATH, "w") as jar:
        for name, content in sorted(entries.items()):
            jar.writestr(zipfile.ZipInfo(name), content, zipfile.ZIP_DEFLATED)


if __name__ == "__main__":
    build_jar()
