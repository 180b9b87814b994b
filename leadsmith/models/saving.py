"""MLlib-compatible persistence for this library's stages, standalone or inside a pipeline."""

from __future__ import annotations

from abc import abstractmethod
from typing import Self

from pyspark.ml.util import (
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import SparkSession


class SavableStage(MLWritable, MLReadable):
    """Mixin that provides ``save``, ``write`` and ``load`` for stages implementing `write_to` and `read_from`."""

    @abstractmethod
    def write_to(self, spark: SparkSession, location: str) -> None: ...

    @classmethod
    @abstractmethod
    def read_from(cls, spark: SparkSession, location: str) -> Self: ...

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


class _StageWriter(MLWriter):
    def __init__(self, stage: SavableStage):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession)
        self.stage.write_to(self.sparkSession, path)


class _StageReader(MLReader):
    def __init__(self, kind: type[SavableStage]):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> SavableStage:
        return self.kind.read_from(self.sparkSession, path)
