"""Word lists and regex patterns for detecting person and street names."""

from __future__ import annotations

# Common given names, by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """
        Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Hannah Isabel Jane Jennifer Jessica Julia
        Karen Laura Linda Lisa Lucía Maria María Marie Mary Monika Nathalie Olivia Patricia Sabine Sarah Sofia Sophie
        Susan Ursula
    """.split(),
    (
        "Latin",
        "male",
    ): """
        Andreas Andrew Antonio Carlos Charles Daniel David François Hans Jacques James Javier John Jorge José Joseph
        Juan Jürgen Klaus Louis Lucas Luis Manuel Matthew Michael Miguel Nicolas Pablo Paul Peter Pierre Richard
        Robert Thomas William
    """.split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("Greek", "female"): "Αγγελική Βασιλική Ελένη Κατερίνα Μαρία Σοφία".split(),
    ("Greek", "male"): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}

# Honorifics that precede a name. The abbreviated ones may end in a full stop.
SHORT_TITLES = "Dr Mlle Mme Mr Mrs Ms Mx Prof Sr Sra Srta".split()
TITLES = "Frau Herr Herrn Madame Miss Monsieur Señor Señora господин госпожа κυρία κύριος".split()

# Self-introduction phrases that precede a name.
INTRODUCTION_PHRASES = [
    "ich heiße",
    "je m'appelle",
    "me llamo",
    "mein name ist",
    "my name is",
    "меня зовут",
    "με λένε",
]

# Street types follow the street name in English and precede it in French.
STREET_SUFFIXES = "Ave Avenue Blvd Boulevard Lane Rd Road Street Terrace".split()
STREET_PREFIXES = "allée avenue boulevard chemin impasse quai rue".split()

# Name suffixes that indicate gender. They are preserved in surrogates.
GENDERED_SUFFIXES = "a o ová ska ski а вич вна ев ева ин ина ов ова ская ский α ας άς η ης ής ος ός ου".split()

ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]

NAME_WORD = r"(?:[OD]['’]|Ma?c(?=\p{Lu}))?\p{Lu}[\p{Ll}\p{M}]{1,40}+(?:-\p{Lu}[\p{Ll}\p{M}]{1,40}+)?"

_TITLE = rf"(?:(?:{'|'.join(SHORT_TITLES)})\.?|{'|'.join(TITLES)}) "
_GIVEN_NAME = f"(?:{'|'.join(ALL_GIVEN_NAMES)})"
_MIDDLE_NAME = (
    rf"(?:(?:{_GIVEN_NAME}|\p{{Lu}}\.|\p{{Lu}}\p{{Ll}}{{1,40}}(?:вич|вна)) )?"
)
_INTRODUCTION_LOOKBEHIND = rf"(?<=(?iu:{'|'.join(INTRODUCTION_PHRASES)}) )"
_TITLE_INITIALS = "".join(sorted({title[0] for title in TITLES}))

# Matches a name after a title or an introduction, or a known given name followed by a capitalised word.
# Group 1 captures the name.
PERSON = (
    rf"(?=[\p{{Lu}}{_TITLE_INITIALS}])(?<![\p{{L}}\p{{N}}])"
    rf"(?:(?:{_TITLE}){{1,3}}+|(?={_GIVEN_NAME} \p{{Lu}}[\p{{Ll}}.'’])|(?<=\p{{Ll}} ){_INTRODUCTION_LOOKBEHIND})"
    rf"(?!{_TITLE})({NAME_WORD}(?: {_MIDDLE_NAME}{NAME_WORD})?)(?![\p{{L}}\p{{N}}])"
)

# The last five characters of each introduction and lowercase title. A fixed-length lookbehind is cheaper to match.
_CONTEXT_SUFFIXES = "|".join(
    phrase[-5:] for phrase in [*INTRODUCTION_PHRASES, *filter(str.islower, TITLES)]
)

# Matches at a capitalised word in every PERSON match. Titles and given names are only tried before another such word.
PERSON_PREFILTER = rf"(?=\p{{L}}{{1,40}}+\.? \p{{Lu}})(?:{_TITLE}|{_GIVEN_NAME} )|(?<=\p{{Ll}} )(?<=(?iu:{_CONTEXT_SUFFIXES}) )"
