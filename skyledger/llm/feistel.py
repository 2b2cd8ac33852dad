"""Format-preserving keyed permutations of short symbol sequences, as native Spark expressions."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.llm.corpus import let

DIGITS = (string.digits,)
DIGITS_AND_LETTERS = (string.digits, string.ascii_lowercase)
HEX_DIGITS = ("0123456789abcdef",)

_ROUNDS = 10


def interleave(gaps: Column, parts: Column) -> Column:
    """Concatenate n + 1 ``gaps`` with n ``parts`` between them."""
    return F.array_join(
        F.zip_with(gaps, parts, lambda gap, part: F.concat_ws("", gap, part)), ""
    )


@dataclass(frozen=True)
class FeistelCipher:
    """An alternating Feistel network whose round function is SHA-256 with a secret key.

    Each round adds an offset to every second symbol, modulo its radix, derived from the remaining
    symbols. Subtracting the same offset reverses the round, so the network is a bijection; set
    ``inverse`` to decrypt. A ``tweak`` selects an independent permutation under the same key.
    """

    key: str = field(repr=False)
    inverse: bool = False

    def permute(self, values: Column, radices: Column, tweak: Column) -> Column:
        """Map an array of integers, each in the range ``[0, radix)``, to another such array."""
        rounds = F.sequence(F.lit(1), F.lit(_ROUNDS))

        def run_round(state: Column, round_number: Column, moduli: Column) -> Column:
            def shift_symbol(value: Column, index: Column, seed: Column) -> Column:
                digest = F.sha2(F.concat_ws("|", seed, index), 256)
                offset = F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")
                shifted = F.pmod(
                    value - offset if self.inverse else value + offset, moduli[index]
                )
                return F.when((index + round_number) % 2 == 0, shifted).otherwise(value)

            unchanged_half = F.filter(
                state, lambda _, index: (index + round_number) % 2 == 1
            )
            round_inputs = [
                tweak,
                round_number,
                moduli.cast("string"),
                unchanged_half.cast("string"),
            ]
            return let(
                F.concat_ws("|", F.lit(f"feistel-key:{self.key}"), *round_inputs),
                lambda seed: F.transform(
                    state, lambda value, index: shift_symbol(value, index, seed)
                ),
            )

        return let(
            radices,
            lambda moduli: F.aggregate(
                F.reverse(rounds) if self.inverse else rounds,
                values.cast("array<long>"),
                lambda state, round_number: run_round(state, round_number, moduli),
            ),
        )

    def permute_text(
        self, text: Column, alphabets: Sequence[str], tweak: Column
    ) -> Column:
        """Replace each character with one from the same alphabet.

        Characters outside ``alphabets`` are preserved and do not affect the permutation.
        """
        alphabet_pattern = f"[{''.join(alphabets)}]"

        def find_alphabet(character: Column) -> Column:
            return F.coalesce(
                *(
                    F.when(F.lit(alphabet).contains(character), alphabet)
                    for alphabet in alphabets
                )
            )

        def permute_characters(characters: Column) -> Column:
            values = F.transform(
                characters,
                lambda character: F.position(character, find_alphabet(character)) - 1,
            )
            radices = F.transform(
                characters, lambda character: F.length(find_alphabet(character))
            )
            return F.zip_with(
                characters,
                self.permute(values, radices, tweak),
                lambda character, value: F.substr(
                    find_alphabet(character), value.cast("int") + 1, F.lit(1)
                ),
            )

        return interleave(
            F.split(text, alphabet_pattern),
            let(
                F.regexp_extract_all(text, F.lit(alphabet_pattern), 0),
                permute_characters,
            ),
        )
