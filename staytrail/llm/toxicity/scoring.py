"""Score text toxicity from the clauses matched by the grammar."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame

from staytrail.llm.batches import measure_texts
from staytrail.llm.toxicity import grammar
from staytrail.llm.toxicity.lexicon import COMMON_INSULTS, stem, tokenize, word_classes


def score_toxicity(
    docs: DataFrame, insults: Mapping[str, float] = COMMON_INSULTS
) -> DataFrame:
    """Add ``score``, the probability that at least one clause is toxic, and ``n_clauses``, the matched clause count.

    ``insults`` maps words, or stems ending in ``*``, to their probability of being abusive; see ``learn_insults``.
    Each text is scored in full in a single linear-time pass, with no shuffle. Null or empty texts score 0. The score
    depends only on the text, so duplicate rows get the same score.
    """
    matcher = ClauseMatcher(insults)

    def score_text(text: bytes) -> tuple[float, int]:
        clause_log_odds = matcher.clause_odds(text)
        return 1 - math.prod(
            0.5 - 0.5 * math.tanh(log_odds / 2) for log_odds in clause_log_odds
        ), len(clause_log_odds)

    return measure_texts(docs, score_text, "score double, n_clauses long")


class ClauseMatcher:
    """Matches toxic clauses using the compiled grammar and a lexicon."""

    def __init__(self, insults: Mapping[str, float]):
        self.arcs = grammar.compile_grammar()
        self.classes = word_classes(insults)

    def clause_odds(self, text: bytes) -> list[float]:
        """Return the log-odds of each clause that contains an insult or a threat, in order of appearance."""
        tokens = [*tokenize(text), "\n"]
        get_symbol = self.classes.get
        symbols = {
            token: get_symbol(token) or get_symbol(stem(token), grammar.WORD)
            for token in set(tokens)
        }
        if {grammar.HARM, *grammar.INSULT_GRADES}.isdisjoint(symbols.values()):
            return []
        clause_log_odds, state, log_odds = [], 0, 0.0
        for token in tokens:
            state, output, weight = self.arcs[state][symbols[token]]
            log_odds += weight
            if output == grammar.MATCH:
                clause_log_odds.append(log_odds)
            if output in (grammar.MATCH, grammar.END):
                log_odds = 0.0
        return clause_log_odds
