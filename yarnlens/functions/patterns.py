"""Line markers, line shapes, units and code tables of the log formats.

Everything that has to follow the log formats lives here, so that a newer
logger layout or unit name means editing one module.  Patterns are Java
regular expressions used by Spark's ``rlike`` and ``regexp_extract``; they
are kept as literals so that Spark compiles each once per task.
"""

from __future__ import annotations

# Substrings that make a log line worth parsing, in the order they are tested.
HEADER_MARKER = "Container:"
ESTIMATE_MARKER = "memory.MemoryStore:"
STORAGE_MARKER = "storage.BlockManagerInfo:"
MARKERS = (HEADER_MARKER, ESTIMATE_MARKER, STORAGE_MARKER)

# A log line's date (yy/MM/dd) and clock (HH:mm:ss), with an optional fraction
# of a second after the clock.  Groups: date, clock.
_STAMP = r"([0-9]{2}/[0-9]{2}/[0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2})(?:[.,][0-9]+)?"
# A logged quantity: a decimal number and a unit word.  Groups: number, unit.
_QUANTITY = r"(-?[0-9]+(?:\.[0-9]+)?) (\w+)"

#: ``Container: container_<id> on <host>.<domain>_<port>``; any domain is
#: accepted and the host is its first label.  Groups: id, host, port.
HEADER_PATTERN = r"Container: container_(\S+) on ([^.\s]+)\S*_([0-9]+)(?=\s|$)"

#: MemoryStore estimate of a stored block.
#: Groups: date, clock, block, stored_as, size, size_unit, free, free_unit.
ESTIMATE_PATTERN = (
    _STAMP + r" INFO memory\.MemoryStore: Block (\w+) stored as (\w+) in memory "
    r"\(estimated size " + _QUANTITY + r", free " + _QUANTITY + r"\)"
)

#: BlockManagerInfo message with the endpoint after "in memory".
#: Groups: date, clock, action, block, node, port, size, size_unit, free, free_unit.
ADDED_PATTERN = (
    _STAMP + r" INFO storage\.BlockManagerInfo: (\w+) (\w+) in memory on (\S+):([0-9]+) "
    r"\(size: " + _QUANTITY + r", free: " + _QUANTITY + r"\)"
)

#: BlockManagerInfo message with the endpoint before "in memory".
#: Groups as in :data:`ADDED_PATTERN`.
REMOVED_PATTERN = (
    _STAMP + r" INFO storage\.BlockManagerInfo: (\w+) (\w+) on (\S+):([0-9]+) in memory "
    r"\(size: " + _QUANTITY + r", free: " + _QUANTITY + r"\)"
)

#: Severity at the start of a log line, after the date, clock and fraction.
LEVEL_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:[.,][0-9]+)? (INFO|WARN|ERROR|DEBUG|TRACE)"

#: Cadence label of each SC folder code.
CADENCE_LABELS = {
    "86": "Daily",
    "87": "NSI Weekly",
    "88": "Cal Weekly",
    "89": "NSI Monthly",
    "90": "Cal Monthly",
}

#: Unit names and their power of 1024 (B = 0 ... TB = 4), case-sensitive.
UNIT_POWERS = {"B": 0, "KB": 1, "MB": 2, "GB": 3, "TB": 4}

#: Unit rules of the original reports: size converts only KB and MB and free
#: only MB and GB; every other unit keeps the number as logged.
LEGACY_SIZE_FACTORS = {"KB": 1024.0, "MB": 1048576.0}
LEGACY_FREE_FACTORS = {"MB": 1024.0, "GB": 1048576.0}

#: Name parts each job prefix needs, after splitting the base name on ``_``.
NAME_PARTS_NEEDED = {"DXG": 8, "SC": 9, "ScRef": 5}

#: Families whose folder decides the job type (``sc/86`` .. ``sc/90``).
DEFAULT_FAMILIES = ("dxg", "sc/86", "sc/87")
