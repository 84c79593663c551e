"""Small archives of synthetic sensor files, some deliberately corrupted, and a pure-Python reference parser."""

import datetime
import io
import re
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

from tests.support import zip_bytes


def sensor_path(
    network: str, station: str, code: str = "sm", probe: str = "Probe"
) -> str:
    return f"{network}/{station}/{network}_{network}_{station}_{code}_0.050000_0.100000_{probe}_20240101_20240103.stm"


def sensor_text(
    network: str,
    station: str,
    *lines: str,
    position: str = "13.5 2.5",
    depth: str = "0.05 0.10",
) -> str:
    return "\n".join(
        [f"EXP {network}  {station}\t{position} 250.00 {depth} Probe  mk 2", *lines, ""]
    )


def zip_with_corrupt_member(members: dict[str, str], marker: bytes) -> bytes:
    """Build a zip archive in which the member containing ``marker`` fails its CRC check."""
    return zip_bytes(members, zipfile.ZIP_STORED).replace(marker, b"?" * len(marker))


HILL = sensor_path("NET", "Hill")
DEEP = sensor_path("NET", "Hill", probe="Deep")
VALE = sensor_path("NET", "Vale")
ATTRIBUTES = """key;unit;depth_from;depth_to;value
clay_fraction;%;0.00;0.30;12
clay_fraction;%;0.30;1.00;20
lc_2010;;;;grass
"""

DOWNLOADS = {
    "africa/first.zip": zip_bytes(
        {
            "NET/": "",
            HILL: sensor_text(
                "NET",
                "Hill",
                "2024/01/01 00:00 0.125 G M",
                "2024/01/01 01:00 0.375",
                "2024/01/03 00:00 -9999 M",
            ),
            DEEP: sensor_text(
                "NET",
                "Hill",
                "2024/01/01 00:00 0.5 G M",
                "2024/02/30 00:00 0.5",
                depth="0.30 0.50",
            ),
            "NET/Hill/NET_NET_Hill_static_variables.csv": ATTRIBUTES,
            sensor_path("AIR", "Top", "ta"): sensor_text(
                "AIR", "Top", "2024/01/01 00:00 21.5 G M"
            ),
            "Readme.txt": "Made up for the tests.",
        }
    ),
    "africa/older/second.zip": zip_with_corrupt_member(
        {
            VALE: sensor_text("NET", "Vale", position="-1.25 3"),
            sensor_path("NET", "Lost"): sensor_text(
                "NET", "Lost", "2024/01/01 00:00 0.9 DAMAGE"
            ),
            sensor_path("NET", "Short"): "NET NET Short 1 2\n2024/01/01 00:00 0.9\n",
        },
        b"DAMAGE",
    ),
    "asia/third.zip": zip_bytes(
        {
            sensor_path("NET", "East"): sensor_text(
                "NET", "East", "2024/03/10 02:30 0.25 G M"
            )
        }
    ),
    "asia/cut.zip": zip_bytes({HILL: sensor_text("NET", "Hill")})[:60],
    "asia/empty.zip": b"",
    "asia/running.zip.tmp": zip_bytes({HILL: sensor_text("NET", "Hill")}),
}


def number(text: str) -> float | None:
    return (
        float(text)
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII)
        else None
    )


def unpack(content: bytes) -> dict[str, bytes | None] | None:
    """Map each member name to its bytes (None if unreadable), or return None if the archive is unreadable."""

    def read_member(archive: zipfile.ZipFile, name: str) -> bytes | None:
        try:
            return archive.read(name)
        except (zipfile.BadZipFile, zlib.error, EOFError):
            return None

    try:
        zip_file = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None
    return {name: read_member(zip_file, name) for name in zip_file.namelist()}


def text_lines(content: bytes) -> list[str]:
    return re.split("\r\n|\r|\n", content.decode(errors="ignore"))


@dataclass
class SensorFile:
    archive: str
    path: str
    header: list[str]
    readings: list[tuple]
    bad_lines: list[int]

    @property
    def code(self) -> str:
        return self.path.split("_")[-6]


def sensor_files(archives: dict[str, bytes]) -> Iterator[SensorFile]:
    """Yield valid sensor files, with readings as (line number, timestamp, value, quality flag, provider flag)."""
    for archive, content in archives.items():
        for path, member in (unpack(content) or {}).items():
            if not path.endswith(".stm") or member is None:
                continue
            header, *rows = (
                re.findall(r"[^ \t]+", line) for line in text_lines(member)
            )
            if len(header) < 9 or None in (number(header[3]), number(header[4])):
                continue
            parsed = {
                line_no: _parse_reading(fields)
                for line_no, fields in enumerate(rows, 2)
                if fields
            }
            readings = [
                (line_no, *fields) for line_no, fields in parsed.items() if fields
            ]
            yield SensorFile(
                archive,
                path,
                header,
                readings,
                [line_no for line_no in parsed if not parsed[line_no]],
            )


def _parse_reading(fields: list[str]) -> tuple | None:
    date, time, value, quality_flag, provider_flag = [*fields, None, None, None, None][
        :5
    ]
    if (
        value is None
        or len(date) != 10
        or len(time) != 5
        or (number(value) is None and value != "NaN")
    ):
        return None
    try:
        return (
            datetime.datetime.strptime(f"{date} {time}", "%Y/%m/%d %H:%M"),
            number(value),
            quality_flag,
            provider_flag,
        )
    except ValueError:
        return None
