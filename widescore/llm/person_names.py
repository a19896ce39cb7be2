"""Word lists for detecting person names and generating their surrogates."""

# Honorifics that precede a name.
TITLES = "Dr Frau Herr Madame Miss Mlle Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra Srta Господин Госпожа".split()

# Common given names, by script and gender. A surrogate is drawn from the same list as the original name.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """
        Alice Amanda Ana Anna Barbara Camille Carmen Claire Claudia Elena Elizabeth Emily Emma Fatima Gabriele Hannah
        Helen Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria María Marie Mary Monika
        Nancy Nathalie Olivia Patricia Petra Priya Sabine Sandra Sarah Sofia Sophie Susan Ursula
    """.split(),
    (
        "Latin",
        "male",
    ): """
        Ahmed Andreas Andrew Antonio Bob Carlos Charles Christopher Daniel David François George Hans Jacques James
        Javier John José Joseph Juan Jürgen Kevin Klaus Luis Manuel Matthew Michael Miguel Mohammed Nicolas Pablo Paul
        Pedro Peter Philippe Pierre Rahul Richard Robert Stefan Steven Thomas William Wolfgang
    """.split(),
    (
        "Cyrillic",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("Greek", "female"): "Αγγελική Βασιλική Γεωργία Ελένη Κατερίνα Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος".split(),
}

# For synthetic names, by script: consonants, vowels, feminine name regex, feminine suffix and masculine suffix.
NAME_PHONETICS = {
    "Cyrillic": ("бвгдзклмнпрст", "аеиоу", "[ая]$", "ова", "ов"),
    "Greek": ("βγδζκλμνπρτφ", "αειου", "[^ς]$", "ίδου", "ίδης"),
    "Latin": ("bdfgklmnprstv", "aeiou", "a$", "a", "er"),
}
