"""Vegetation, soil and water indices over the scaled band columns `r`, `g`, `b` and `nir`."""

from landloom.functions.values import double

# RGB weights for the luma (Y) and chroma (U, V) components.
YUV_WEIGHTS = {
    "yuv_y": (0.299, 0.587, 0.114),
    "yuv_u": (-0.147, -0.289, 0.436),
    "yuv_v": (0.615, -0.515, -0.100),
}


def yuv_colours() -> dict[str, str]:
    """Return SQL expressions that convert RGB to YUV."""
    return {
        name: " + ".join(
            f"{double(weight)} * {band}" for weight, band in zip(weights, "rgb")
        )
        for name, weights in YUV_WEIGHTS.items()
    }


def spectral_indices(overflow: float | None = None) -> dict[str, str]:
    """Return SQL expressions for the 23 spectral indices, keyed by name.

    Undefined values are null. If set, `overflow` is the result of dividing a positive number by
    zero.
    """

    def ratio(numerator: str, denominator: str) -> str:
        quotient = f"try_divide({numerator}, {denominator})"
        if overflow is None:
            return quotient
        return (
            f"if({denominator} = 0 AND {numerator} > 0, {double(overflow)}, {quotient})"
        )

    def normalized_difference(left: str, right: str) -> str:
        return ratio(f"{left} - {right}", f"{left} + {right}")

    def square(value: str) -> str:
        return f"({value}) * ({value})"

    def root(function: str, value: str) -> str:
        return f"if({value} >= 0, {function}({value}), NULL)"

    return {
        "mgrvi": normalized_difference("g * g", "r * r"),
        "grvi": normalized_difference("g", "r"),
        "rgbvi": normalized_difference("g * g", "r * b"),
        "exg": "2 * g - r - b",
        "exgr": "(2 * g - r - b) - 1.4D * r - g",
        "ndvi": normalized_difference("nir", "r"),
        "savi": ratio("1.5D * (nir - r)", "nir + r + 0.5D"),
        "msavi": f"(2 * nir + 1 - {root('sqrt', square('2 * nir + 1') + ' - 8 * (nir - r)')}) / 2",
        "gndvi": normalized_difference("nir", "g"),
        "osavi": ratio("1.16D * (nir - r)", "nir + r + 0.16D"),
        "gci": f"{ratio('nir', 'g + 0.001D')} - 1",
        "ndwi": normalized_difference("g", "nir"),
        "bai": ratio("1D", f"{square('0.01D - r')} + {square('0.06D - nir')}"),
        "npcri": normalized_difference("r", "b"),
        "avi": root("cbrt", "nir * (1 - r) * (nir - r)"),
        "si": root("cbrt", "(1 - r) * (1 - g) * (1 - b)"),
        "rvi": ratio("nir", "r"),
        "sr": ratio("r", "nir"),
        "tvi": "60 * (nir - g) - 200 * (r - g)",
        "wii": "0.91D * r + 0.43D * nir",
        "dvw": f"{normalized_difference('nir', 'r')} - {normalized_difference('g', 'nir')}",
        "ifw": "nir - g",
        "ipvi": ratio("nir", "nir + r"),
    }
