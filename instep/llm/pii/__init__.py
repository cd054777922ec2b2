"""Replace PII and secrets with synthetic values of the same kind, script, gender and format.

``kinds`` defines the entity types, ``mentions`` detects them, ``surrogates`` assigns each entity in the corpus a
unique replacement, and ``rewrite`` applies the replacements. All steps use only Spark SQL expressions, aggregations
and joins.
"""

from instep.llm.pii.rewrite import replace_personal_data

__all__ = ["replace_personal_data"]
