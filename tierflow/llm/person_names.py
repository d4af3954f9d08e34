"""Names and titles used to detect person names and generate surrogates for them."""

from typing import NamedTuple


class Script(NamedTuple):
    """The letters and common names of one Unicode script. Name lists are whitespace-separated.

    For scripts with gendered family names, `female_ending` is a regex that matches the female suffix.
    """

    name: str
    consonants: str
    vowels: str
    female: str
    male: str
    family: str
    female_family: str = ""
    female_ending: str = ""


# The first script is also the fallback for names in unlisted scripts.
SCRIPTS = (
    Script(
        "Latin",
        consonants="bcdfghjklmnpqrstvwxyz",
        vowels="aeiou",
        female="""Alice Amanda Anna Barbara Camille Carmen Claire Claudia Elizabeth Emily Emma Fatima Hannah Isabel
            Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria María Marie Mary Michelle Monika
            Nancy Olivia Patricia Priya Rachel Sabine Sandra Sarah Sofia Sophie Susan""",
        male="""Ahmed Andreas Andrew Anthony Antonio Bob Brian Carlos Charles Christopher Daniel David Edward François
            George Hans Jacques James Javier John José Joseph Juan Kevin Klaus Luis Matthew Michael Miguel Mohammed
            Paul Peter Pierre Richard Robert Stefan Steven Thomas William Wolfgang""",
        family="""Abbott Becker Castillo Dawson Dupont Fischer Fletcher Girard Hartley Keller Lambert Medina Moreau
            Navarro Norris Ortega Porter Richter Sutton Vogel""",
    ),
    Script(
        "Cyrillic",
        consonants="бвгджзклмнпрстфхцчшщ",
        vowels="аеиоуыэюя",
        female="Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна",
        male="Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей",
        family="Волков Зайцев Козлов Лебедев Морозов Орлов",
        female_family="Волкова Зайцева Козлова Лебедева Морозова Орлова",
        female_ending="[ая]",
    ),
    Script(
        "Greek",
        consonants="βγδζθκλμνξπρστφχψ",
        vowels="αεηιουω",
        female="Βασιλική Ελένη Κατερίνα Μαρία Σοφία",
        male="Γιάννης Γιώργος Δημήτρης Κώστας Νίκος",
        family="Βλάχος Καλλέργης Μακρής Παππάς",
        female_family="Βλάχου Καλλέργη Μακρή Παππά",
        female_ending="[^ς]",
    ),
)

# Honorifics in English, German, French and Spanish.
FEMALE_TITLES = "Miss Mrs Ms Frau Madame Mlle Mme Señora Sra Srta".split()
MALE_TITLES = "Mr Herr Monsieur Señor Sr".split()
OTHER_TITLES = "Dr Mx Prof".split()

# Self-introduction phrases in the same languages.
INTRODUCTIONS = (
    "my name is",
    "ich heiße",
    "mein Name ist",
    "je m'appelle",
    "me llamo",
    "mi nombre es",
)
