import random

from playledger.audits.spellings import fuzzy_match_games
from tests.builders import row_multiset, make_df


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for i, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (source_char != target_char),
                )
            )
    return row[-1]


def test_fuzzy_match_agrees_with_brute_force(spark):
    rng = random.Random(5)

    def generate_words(count):
        return {"".join(rng.choices("abc", k=rng.randrange(10))) for _ in range(count)}

    tokens = generate_words(1500)
    games = generate_words(25)
    best_matches = {
        token: min((edit_distance(token, game), game) for game in games)
        for token in tokens
    }
    matches_df = fuzzy_match_games(
        make_df(spark, "token string", [(token,) for token in tokens]),
        make_df(spark, "game_name string", [(game,) for game in games]),
        max_distance=2,
    )
    expected = {
        (token, game, distance): 1
        for token, (distance, game) in best_matches.items()
        if distance <= 2
    }
    assert row_multiset(matches_df) == expected and 0 < len(expected) < len(tokens)
