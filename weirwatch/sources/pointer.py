"""Manifest files that track a store's current directories. They do not list batches, so they do not grow with them."""

import json
from dataclasses import asdict, dataclass, field

from weirwatch.sources.files import Files


@dataclass(frozen=True)
class Copy:
    """A table's data directory and the store versions of its creation, last append and last overwrite.

    ``rewritten`` maps each partition to its last superseded batch and the batch that replaced it.
    ``seed`` references earlier rows stored elsewhere. A ``plain`` directory has no partitions or batches.
    """

    folder: str
    plain: bool = False
    created: int = 0
    appended: int = 0
    replaced: int = 0
    rewritten: dict[str, list[int]] = field(default_factory=dict)
    seed: "Copy | None" = None

    @classmethod
    def first(cls, table_name: str, seed: "Copy | None" = None) -> "Copy":
        """Return a table's initial copy, which is used until the table is fully overwritten."""
        return cls(f"{table_name}/0", seed=seed)

    @classmethod
    def parse(cls, fields: dict | None) -> "Copy | None":
        """Deserialize a copy from the output of ``dataclasses.asdict``."""
        return fields and cls(**fields | {"seed": cls.parse(fields["seed"])})


@dataclass(frozen=True)
class Pointer:
    """Manifest of one store version. ``moves`` maps staged directories to final paths; ``appends`` is a subset of them."""

    version: int
    tables: dict[str, Copy]
    marks: dict[str, int | None] = field(default_factory=dict)
    moves: dict[str, str] = field(default_factory=dict)
    appends: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class PointerLog:
    """Commit log of consecutively numbered pointers for the store at ``location``."""

    files: Files
    location: str

    def newest(self, known_version: int = 0) -> Pointer:
        """Find the latest pointer without listing the log. If there is none, use exported ``<table>.parquet`` files."""
        step = 1
        while step:
            exists = self.files.exists(self._path(known_version + step))
            known_version, step = (
                (known_version + step, 2 * step)
                if exists
                else (known_version, step // 2)
            )
        if known_version:
            return self._settled(self.load(known_version))
        table_names = (
            name.removesuffix(".parquet")
            for name in self.files.names(f"{self.location}/*.parquet")
        )
        return Pointer(
            0,
            {
                name: Copy.first(name, Copy(f"{name}.parquet", plain=True))
                for name in table_names
            },
        )

    def load(self, version: int) -> Pointer:
        """Read the pointer for the given version."""
        fields = json.loads(self.files.read_text(self._path(version)))
        return Pointer(
            **fields
            | {
                "tables": {
                    name: Copy.parse(copy) for name, copy in fields["tables"].items()
                }
            }
        )

    def publish(self, pointer: Pointer) -> Pointer | None:
        """Commit ``pointer`` as the latest version. Return None if another job committed that version first."""
        is_published = self.files.publish_text(
            self._path(pointer.version), json.dumps(asdict(pointer))
        )
        return self._settled(pointer) if is_published else None

    def _settled(self, pointer: Pointer) -> Pointer:
        """Complete any pending moves. Readers do this too, so a crash right after publishing loses no data."""
        for source, target in pointer.moves.items():
            self.files.move_once(
                f"{self.location}/{source}", f"{self.location}/{target}"
            )
        return pointer

    def _path(self, version: int) -> str:
        return f"{self.location}/_version/{version:012d}.json"
