"""Small-file operations using the Hadoop FileSystem API, so they work wherever Spark can write."""

from uuid import uuid4

from pyspark.sql import SparkSession


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in ``folder``, or an empty list if it does not exist."""
    filesystem, path = _resolve_hadoop_path(spark, folder)
    if not filesystem.exists(path):
        return []
    return [status.getPath().getName() for status in filesystem.listStatus(path)]


def is_file(spark: SparkSession, location: str) -> bool:
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.exists(path) and filesystem.getFileStatus(path).isFile()


def read_text(spark: SparkSession, file: str) -> str:
    filesystem, path = _resolve_hadoop_path(spark, file)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, file: str, text: str) -> None:
    """Atomically create ``file`` containing ``text``. The file must not already exist."""
    filesystem, path = _resolve_hadoop_path(spark, file)
    temp_path = path.suffix(f".{uuid4().hex}.draft")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if filesystem.exists(path) or not filesystem.rename(temp_path, path):
        raise FileExistsError(file)


class TemporaryFolder:
    """A uniquely named folder under ``parent``, deleted on application exit or by ``remove``."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.location = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self._filesystem, self._path = _resolve_hadoop_path(spark, self.location)
        self._filesystem.mkdirs(self._path)
        self._filesystem.deleteOnExit(self._path)

    def remove(self) -> None:
        self._filesystem.delete(self._path, True)
        self._filesystem.cancelDeleteOnExit(self._path)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
