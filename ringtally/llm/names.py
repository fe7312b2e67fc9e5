"""Reference data for detecting and replacing personal names."""

FEMALE = "female_name"
MALE = "male_name"
EITHER = "given_name"
FAMILY = "family_name"

# Common given names, by script and gender.
GIVEN_NAMES = {
    (
        "LATIN",
        FEMALE,
    ): """
        alice amanda anna barbara camille carmen charlotte claire claudia elena elizabeth emily emma
        françoise giulia hannah helen isabel jennifer jessica julia karen katharina laura linda lisa
        lucía margaret maria marie mary maría monika nathalie olivia patricia sabine sarah sophie
        susan ursula
    """.split(),
    (
        "LATIN",
        MALE,
    ): """
        alejandro andreas andrew antonio carlos charles christopher daniel david françois george
        giovanni hans jacques james javier john joseph josé juan jürgen klaus luis manuel matthew
        michael miguel nicolas paul peter philippe pierre richard robert stefan steven thomas
        william wolfgang
    """.split(),
    (
        "CYRILLIC",
        FEMALE,
    ): "анна екатерина елена ирина мария наталья ольга светлана татьяна".split(),
    (
        "CYRILLIC",
        MALE,
    ): "александр алексей андрей владимир дмитрий иван михаил сергей".split(),
    ("GREEK", FEMALE): "αικατερίνη αναστασία βασιλική ελένη μαρία σοφία".split(),
    (
        "GREEK",
        MALE,
    ): "γεώργιος δημήτριος ιωάννης κωνσταντίνος νικόλαος παναγιώτης".split(),
}

# Honorifics, by implied gender.
TITLES = {
    FEMALE: "Mrs Ms Miss Frau Madame Mme Señora Sra Госпожа Κυρία".split(),
    MALE: "Mr Herr Monsieur Señor Sr Господин Κύριος".split(),
    EITHER: "Dr Prof".split(),
}

# Suffixes that make a generated word look like a given name, by script and gender.
GIVEN_NAME_SUFFIXES = {
    ("LATIN", FEMALE): ("a", "ella", "ia", "ina"),
    ("LATIN", MALE): ("ard", "o", "on", "us"),
    ("CYRILLIC", FEMALE): ("а", "ина", "ия"),
    ("CYRILLIC", MALE): ("ий", "ор", "слав"),
    ("GREEK", FEMALE): ("ία", "ίνη"),
    ("GREEK", MALE): ("ης", "ος"),
}

# Family name suffixes that indicate gender and are therefore preserved on replacement.
FAMILY_NAME_SUFFIXES = (
    "ова",
    "ева",
    "ина",
    "ая",
    "ов",
    "ев",
    "ин",
    "ий",
    "ος",
    "ης",
    "ου",
    "ski",
    "ska",
)

# Vowels and consonants used to generate words, by script.
LETTERS = {
    "LATIN": ("aeiou", "bcdfghjklmnprstvwz"),
    "CYRILLIC": ("аеиоу", "бвгдзклмнпрстфх"),
    "GREEK": ("αεηιο", "βγδζθκλμνπρτφχ"),
}

GENDER_BY_NAME = {
    name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names
}
GENDER_BY_TITLE = {
    title: gender for gender, titles in TITLES.items() for title in titles
}
