"""Word lists for detecting person names and generating their surrogates."""

from __future__ import annotations

import re
from typing import NamedTuple


class Script(NamedTuple):
    """Common given names, basic letters and surrogate stem endings for a writing system."""

    female: str
    male: str
    vowels: str
    consonants: str
    stem_endings: dict[str, str]


# Keyed by Unicode script name. Excludes given names that are also common words, such as Mark.
SCRIPTS = {
    "Latin": Script(
        female="Alice Amanda Ana Anna Barbara Camille Carmen Catherine Claire Claudia Elena Elizabeth "
        "Emily Emma Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lisa "
        "Lucía Margaret Maria María Marie Mary Monika Nathalie Olivia Patricia Priya Sarah Sophie Susan",
        male="Ahmed Alejandro Andreas Andrew Anthony Antonio Bob Carlos Charles Christopher Daniel David "
        "Edward François George Hans Henry Jacques James Javier John José Joseph Juan Klaus Luis "
        "Matthew Michael Miguel Nicolas Paul Peter Pierre Richard Robert Stefan Steven Thomas William",
        vowels="aeiou",
        consonants="bcdfghjklmnpqrstvwxyz",
        stem_endings={"female": "ina", "male": "ard", "given": "en", "family": "ton"},
    ),
    "Cyrillic": Script(
        female="Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Оксана Ольга Светлана Татьяна",
        male="Александр Алексей Андрей Борис Владимир Дмитрий Иван Михаил Николай Павел Сергей Юрий",
        vowels="аеиоуыэюя",
        consonants="бвгджзклмнпрстфхцчшщ",
        stem_endings={"female": "лин", "male": "мир", "given": "слав", "family": "нов"},
    ),
    "Greek": Script(
        female="Αγγελική Αικατερίνη Αφροδίτη Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Ιωάννα Καλλιόπη Μαρία",
        male="Αθανάσιος Γεώργιος Γιάννης Γιώργος Δημήτρης Κωνσταντίνος Νίκος Παναγιώτης",
        vowels="αεηιουω",
        consonants="βγδζθκλμνξπρστφχψ",
        stem_endings={"female": "νίκ", "male": "χάρ", "given": "δώρ", "family": "δάκ"},
    ),
}

# Gender and case suffixes of Russian and Greek names. Surrogates keep the original suffix.
CASE_ENDING = "(?<=..)(?:(?:[аеёийоуыьэюя]|[еоы]м|ых|(?<=[сц]к)(?:им|их|ого))+|[αεηιουωάέήίόύώ]+ς?)$"

# Forms of address in English, German, French, Spanish, Russian and Greek.
FEMALE_TITLES = "Miss Mrs Ms Frau Madame Mlle Mme Señora Sra Srta Госпожа Κυρία"
MALE_TITLES = "Mr Sir Herr Herrn Monsieur Señor Sr Господин Κύριος"
NEUTRAL_TITLES = "Dr Prof"
GREETINGS = "Dear Hello Hi Hallo Liebe Lieber Bonjour Cher Chère Hola Querida Querido Дорогая Дорогой"

# Family name particles, and conjunctions that separate names in a list.
PARTICLES = "bin|da|de|de la|de los|del|della|di|dos|du|ibn|ter|van|van de|van den|van der|von|von der"
CONJUNCTIONS = "and or und et y и και"

# Context cues that typically appear directly after or before a person name.
CUE_WORDS_AFTER = (
    "added admitted agreed argued asked called denied died explained insisted married met noted phoned "
    "recalled replied said says signed testified thanked told visited who writes wrote "
    "erklärte sagte schrieb traf déclare explique dijo escribió "
    "видел видела встретил встретила написал написала сказал сказала είπε έγραψε"
)
CUE_WORDS_BEFORE = (
    "asked hired interviewed invited married met phoned said says thanked told "
    "author brother ceo colleague customer daughter director father friend husband judge manager mayor "
    "minister mother neighbour officer patient president professor senator sister son spokesperson wife"
)
CUE_PHRASES_BEFORE = (
    "according to|name is|name:|posted by|regards,|signed by|sincerely,|written by"
)
FEMALE_PRONOUNS = "she она"
MALE_PRONOUNS = "he his он"

# Words that often start a sentence, and so are capitalised without being names.
ARTICLES = "A An The Das Der Die Ein Eine El La Las Le Les Los Un Una Une"
SENTENCE_OPENERS = (
    "After And Are As At But By For He If In Is It Later Of On She That Then They This To Today Was We When "
    "With Yesterday Den Des Er Es Ist Mit Sie Und Von Zu Con Dans De Del Du Elle En Est Et Il Para Por Pour Que"
)
# Words that precede places and objects, but rarely person names.
WORDS_BEFORE_PLACES = "in the im en в"
# Words that mark a capitalised phrase as an organisation, location or other non-person entity.
DESIGNATORS = (
    "Agency Airport Avenue Bank Center Centre City College Committee Company Corp Corporation Council "
    "County Court Department East Foundation GmbH Group Hospital Hotel House Inc Institute Journal License "
    "Ltd Mount Museum New News North Office Party Police Press River Road San School South Square States "
    "Street Team Times United University World"
)
# Common English words that are also names. In a large enough corpus, usage statistics detect these too.
COMMON_WORD_NAMES = (
    "baker bell bill black brown bush cook fox frank grace grant gray green grey hall hill hope hunt king "
    "little long mark may park price rich rose stone west white will wood young"
)


def stem_and_ending(name: str) -> tuple[str, str]:
    """Split a name into its stem and `CASE_ENDING`. Latin-script names have an empty ending."""
    stem = re.sub(CASE_ENDING, "", name)
    return stem, name[len(stem) :]
