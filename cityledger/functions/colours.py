"""Metrics for RGB colours with channel values from 0 to 255."""

CHANNELS = ("r", "g", "b")
DARK_THRESHOLD = 50


def brightness(red: str = "r", green: str = "g", blue: str = "b") -> str:
    return f"((bigint({red}) + {green} + {blue}) / 3)"


def is_dark(brightness_level: str) -> str:
    return f"({brightness_level} < {DARK_THRESHOLD})"


def warmth(red: str = "r", blue: str = "b") -> str:
    return f"({red} - {blue})"


def unpack(colour: str) -> dict[str, str]:
    """Extract the channels of a colour packed as 0xRRGGBB."""
    return {
        "r": f"shiftright({colour}, 16)",
        "g": f"shiftright({colour}, 8) & 255",
        "b": f"{colour} & 255",
    }
