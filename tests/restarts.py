"""Helpers for testing streaming recovery after a restart."""

from pathlib import Path


def remove_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash after the sink write, so the last batch is replayed."""
    last_commit = max(
        (
            path
            for path in (checkpoint_dir / "commits").iterdir()
            if path.name.isdigit()
        ),
        key=lambda p: int(p.name),
    )
    for path in (last_commit, last_commit.with_name(f".{last_commit.name}.crc")):
        path.unlink(missing_ok=True)
