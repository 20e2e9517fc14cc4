"""Reference writer and reader for classic NetCDF, based on the specification and independent of the library."""

import io
import math
import struct
from types import SimpleNamespace

_TYPE_CODES = dict(enumerate("bchifd", start=1))


def build_netcdf_file(dimensions, variables, version=1, n_records=1):
    """Serialize a classic NetCDF file to bytes.

    ``variables`` maps a name to (dimensions, struct code, flat values, attributes). ``time`` is the record dimension.
    """

    def pad(raw):
        return raw + bytes(-len(raw) % 4)

    def encode_string(text):
        return struct.pack(">i", len(text)) + pad(text.encode())

    def encode_type(code):
        return struct.pack(">i", "bchifd".index(code) + 1)

    sorted_vars = sorted(variables.items(), key=lambda item: "time" in item[1][0])

    def encode_slab(axes, code, values, record):
        size = len(values) // n_records if "time" in axes else len(values)
        return pad(
            struct.pack(f">{size}{code}", *values[record * size : (record + 1) * size])
        )

    first_slabs = [encode_slab(*variable[:3], 0) for _, variable in sorted_vars]
    remaining_slabs = [
        encode_slab(*variable[:3], n)
        for n in range(1, n_records)
        for _, variable in sorted_vars
        if "time" in variable[0]
    ]

    def encode_header(offset):
        out = (
            b"CDF"
            + bytes([version])
            + struct.pack(
                ">iii", n_records * ("time" in dimensions), 10, len(dimensions)
            )
        )
        out += b"".join(
            encode_string(axis) + struct.pack(">i", 0 if axis == "time" else n)
            for axis, n in dimensions.items()
        )
        out += struct.pack(">iiii", 0, 0, 11, len(sorted_vars))
        for (name, (axes, code, _, attributes)), slab in zip(sorted_vars, first_slabs):
            out += encode_string(name) + struct.pack(
                f">i{len(axes)}i", len(axes), *map(list(dimensions).index, axes)
            )
            out += struct.pack(">ii", 12 if attributes else 0, len(attributes))
            for key, value in attributes.items():
                if isinstance(value, str):
                    out += encode_string(key) + encode_type("c") + encode_string(value)
                    continue
                attr_code = code if key == "_FillValue" else "f"
                out += (
                    encode_string(key)
                    + encode_type(attr_code)
                    + struct.pack(">i", 1)
                    + pad(struct.pack(f">{attr_code}", value))
                )
            out += encode_type(code) + struct.pack(
                ">i" + "iq"[version - 1], len(slab), offset
            )
            offset += len(slab)
        return out

    return encode_header(len(encode_header(0))) + b"".join(
        first_slabs + remaining_slabs
    )


def build_tsm_file(values, lons=(0.5, 1.5), lats=(0.5,)):
    """Build a total suspended matter (TSM) raster file with -999 as the no-data value."""
    axes = {"lat": (["lat"], "f", lats, {}), "lon": (["lon"], "f", lons, {})}
    raster = (["lat", "lon"], "f", values, {"_FillValue": -999})
    return build_netcdf_file(
        {"lat": len(lats), "lon": len(lons)}, {**axes, "TSM_mean": raster}
    )


def read_netcdf(content):
    """Return a file's variables by name, or None if it is unreadable. Assumes at most one record."""
    if content is None or content[:4] not in (b"CDF\1", b"CDF\2"):
        return None
    stream = io.BytesIO(content[8:])

    def unpack(code, count=1):
        size = struct.calcsize(f">{count}{code}")
        return struct.unpack(f">{count}{code}", stream.read(size + -size % 4)[:size])

    def read_name():
        return b"".join(unpack("c", *unpack("i"))).decode()

    def read_attributes():
        return {
            read_name(): unpack(_TYPE_CODES[unpack("i")[0]], *unpack("i"))
            for _ in range(unpack("i", 2)[1])
        }

    try:
        dimensions = [(read_name(), *unpack("i")) for _ in range(unpack("i", 2)[1])]
        read_attributes()
        variables = {}
        for _ in range(unpack("i", 2)[1]):
            name, axes, attributes = (
                read_name(),
                dict(dimensions[i] for i in unpack("i", *unpack("i"))),
                read_attributes(),
            )
            code, (offset,) = _TYPE_CODES[unpack("i", 2)[0]], unpack(
                "iq"[content[3] - 1]
            )
            values = struct.unpack_from(
                f">{math.prod(n or 1 for n in axes.values())}{code}", content, offset
            )
            variables[name] = SimpleNamespace(
                axes=list(axes), attributes=attributes, values=values
            )
        return variables
    except struct.error:
        return None


def extract_cells(variables, name):
    """Yield (band, px, py, lon, lat, value) for every cell of a variable."""
    raster = variables[name]
    lats, lons = (variables[axis].values for axis in raster.axes[-2:])
    (fill_value,), (scale,), (offset,) = (
        raster.attributes.get(*key_and_default)
        for key_and_default in (
            ("_FillValue", [None]),
            ("scale_factor", [1.0]),
            ("add_offset", [0.0]),
        )
    )
    for index, raw_value in enumerate(raster.values):
        row_index, px = divmod(index, len(lons))
        band, py = divmod(row_index, len(lats))
        is_valid = raw_value != fill_value and math.isfinite(raw_value)
        yield band + 1, px, py, lons[px], lats[py], (
            raw_value * scale + offset if is_valid else None
        )
