"""University grading rules and text patterns, kept as data.

Every value here defines a reported number or the shape of accepted input, so
each is stated once, plainly, and referenced by the operators.
"""

# Grade-point bands: (lowest total, highest total, grade point), both ends
# inclusive. Totals outside every band (below 40, above 100) earn 0.
GRADE_BANDS = (
    (90, 100, 10),
    (80, 89, 9),
    (70, 79, 8),
    (60, 69, 7),
    (55, 59, 6),
    (50, 54, 5),
    (40, 49, 4),
)

# Per-subject classes for the result-count sheet: minimum repaired total.
SUBJECT_CLASS_FLOORS = (("FCD", 70), ("FC", 60), ("SC", 35))
SUBJECT_FAIL = "Fail"

# Overall student classes: minimum percentage (rounded SGPA times ten).
STUDENT_CLASS_FLOORS = (
    ("First Class with Distinction (FCD)", 70),
    ("First Class (FC)", 60),
    ("Second Class (SC)", 35),
)
STUDENT_FAIL = "Fail"

# Result letters with a meaning: F fails a subject, W is withheld.
RESULT_FAIL = "F"
RESULT_WITHHELD = "W"
RESULT_UNKNOWN = "Unknown"

# Ranks kept on the toppers sheet.
TOPPER_RANKS = 3

# Characters deleted from card text before any pattern is applied.
CARD_DELETED_CHARS = ",&/"

# Title lines that never name a syllabus subject.
SYLLABUS_TITLE_STOP_LINES = ("CIE MARKS", "SEE MARKS", "CREDITS", "EXAM HOURS", "COURSE OBJECTIVES")

# Literal cut out of syllabus sections before words are scored.
MODULE_WORD = "Module"

# Syllabus semesters that are analysed.
SYLLABUS_SEMESTERS = (3, 4, 5, 6, 7, 8)

# Roman numerals accepted as a semester selector.
ROMAN_SEMESTERS = {"I": 1, "II": 2, "III": 3, "IV": 4, "V": 5, "VI": 6, "VII": 7, "VIII": 8}

# Days after announcement past which a marks row counts as loaded late.
LATE_LOAD_DAYS = 60

# Accepted upload extension, compared case-insensitively.
CARD_EXTENSION = ".pdf"

# Semesters of a full course of study, for progress reports.
PROGRESS_SEMESTERS = 8

# Folder that the paths of stored cards start with.
CARD_ROOT = "uploads/"
