"""Incremental decoding of UTF-8 split at arbitrary byte boundaries, such as token boundaries."""

# State machine for well-formed UTF-8 byte sequences (Unicode Standard, table 3-7).
# Each state maps to the byte ranges it accepts, as (low, high, next state) tuples.
_STATE_TRANSITIONS = {
    "start": (
        (0x00, 0x7F, "start"),
        (0xC2, 0xDF, "one more"),
        (0xE0, 0xE0, "after E0"),
        (0xE1, 0xEC, "two more"),
        (0xED, 0xED, "after ED"),
        (0xEE, 0xEF, "two more"),
        (0xF0, 0xF0, "after F0"),
        (0xF1, 0xF3, "three more"),
        (0xF4, 0xF4, "after F4"),
    ),
    "one more": ((0x80, 0xBF, "start"),),
    "two more": ((0x80, 0xBF, "one more"),),
    "three more": ((0x80, 0xBF, "two more"),),
    "after E0": ((0xA0, 0xBF, "one more"),),
    "after ED": ((0x80, 0x9F, "one more"),),
    "after F0": ((0x90, 0xBF, "two more"),),
    "after F4": ((0x80, 0x8F, "two more"),),
}
_NEXT_STATE = {
    (state, byte): target
    for state, transitions in _STATE_TRANSITIONS.items()
    for low, high, target in transitions
    for byte in range(low, high + 1)
}


class Utf8StreamDecoder:
    """Incremental decoder that emits each character once complete. Invalid bytes become U+FFFD."""

    def __init__(self):
        self._held = b""

    def feed(self, data: bytes) -> str:
        """Decode ``data``, buffering any incomplete trailing character for the next call."""
        data = self._held + data
        # The state machine resynchronises at every lead byte, so its final state depends only on
        # the last three bytes. Everything before the incomplete character is decoded in bulk.
        state, n_pending = "start", 0
        for byte in data[-3:]:
            if (state, byte) not in _NEXT_STATE:
                state, n_pending = "start", 0
            state = _NEXT_STATE.get((state, byte), "start")
            n_pending = 0 if state == "start" else n_pending + 1
        complete, self._held = (
            data[: len(data) - n_pending],
            data[len(data) - n_pending :],
        )
        return complete.decode(errors="replace")

    def finish(self) -> str:
        """Flush and reset the decoder, returning U+FFFD if an incomplete character was buffered."""
        pending, self._held = self._held, b""
        return "\N{REPLACEMENT CHARACTER}" if pending else ""
