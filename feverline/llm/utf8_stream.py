"""Incremental UTF-8 decoding for streams where a character may be split across chunks."""

_CONTINUATION_BYTES = range(0x80, 0xC0)
# Lead bytes with a restricted second byte, to reject overlong encodings, surrogates and overflow.
_SECOND_BYTES = {
    0xE0: range(0xA0, 0xC0),
    0xED: range(0x80, 0xA0),
    0xF0: range(0x90, 0xC0),
    0xF4: range(0x80, 0x90),
}


class Utf8StreamDecoder:
    """Decoder that emits each character as soon as it is complete. Invalid bytes become U+FFFD."""

    def __init__(self):
        self._held = b""

    def feed(self, data: bytes) -> str:
        """Decode the next chunk, buffering any incomplete trailing character."""
        data = self._held + data
        n_complete = len(data) - _count_pending_bytes(data[-3:])
        self._held = data[n_complete:]
        return data[:n_complete].decode(errors="replace")

    def close(self) -> str:
        """Flush the buffer, returning U+FFFD for a truncated character or else an empty string."""
        pending, self._held = self._held, b""
        return pending.decode(errors="replace")


def _count_pending_bytes(tail: bytes) -> int:
    """Return the number of trailing bytes that belong to an incomplete UTF-8 character.

    Every lead byte resets the state machine, so only the last three bytes of a stream are needed.
    """
    consumed = 0
    remaining = 0
    expected = _CONTINUATION_BYTES
    for byte in tail:
        if remaining and byte in expected:
            consumed = consumed + 1
            remaining = remaining - 1
            expected = _CONTINUATION_BYTES
        elif 0xC2 <= byte <= 0xF4:
            consumed = 1
            remaining = 1 + (byte >= 0xE0) + (byte >= 0xF0)
            expected = _SECOND_BYTES.get(byte, _CONTINUATION_BYTES)
        else:
            remaining = 0
    return consumed if remaining else 0
