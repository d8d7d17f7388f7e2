"""Code lists for the register and the programme catalogue."""

SECTORS = ("primary", "secondary", "vocational", "higher")

# Primary schools are published without coordinates because there are too many to geocode.
GEOCODED_SECTORS = ("secondary", "vocational", "higher")

TYPE_CODE_COLUMNS = (
    "code_soort",
    "register_sector",
    "institution_type",
    "location_sector",
    "facility_label",
    "code_role",
)

# Default register type codes, used when a job is not given a code table.
# ILOC is higher education in the cleaned register but vocational from the location stage on.
TYPE_CODES = (
    ("BAS", "primary", "main", "primary", "Regular Primary School", "institution"),
    ("SBAS", "primary", "main", "primary", "Special Primary Education", "institution"),
    ("SPEC", "primary", "main", "primary", "Special Education", "institution"),
    ("VST", "primary", "locations", "primary", "Primary Branch Location", "location"),
    (
        "VOS",
        "secondary",
        "main",
        "secondary",
        "Regular Secondary School",
        "institution",
    ),
    (
        "PROS",
        "secondary",
        "specialized",
        "secondary",
        "Practical Education",
        "institution",
    ),
    (
        "AOCV",
        "secondary",
        "specialized",
        "secondary",
        "Agricultural Education",
        "institution",
    ),
    (
        "VSTS",
        "secondary",
        "locations",
        "secondary",
        "Secondary Technical School",
        "location",
    ),
    (
        "VSTZ",
        "secondary",
        "locations",
        "secondary",
        "Secondary Branch Location",
        "location",
    ),
    (
        "ROC",
        "vocational",
        "main",
        "vocational",
        "Regional Education Center",
        "institution",
    ),
    (
        "ROCV",
        "vocational",
        "main",
        "vocational",
        "Specialized Regional Center",
        "institution",
    ),
    (
        "VAK",
        "vocational",
        "specialized",
        "vocational",
        "Vocational School",
        "institution",
    ),
    (
        "VAKV",
        "vocational",
        "specialized",
        "vocational",
        "Advanced Vocational",
        "institution",
    ),
    (
        "ILOC",
        "higher",
        "international",
        "vocational",
        "International Location",
        "location",
    ),
    (
        "HBOS",
        "higher",
        "main",
        "higher",
        "University of Applied Sciences",
        "institution",
    ),
    ("UNIV", "higher", "main", "higher", "Research University", "institution"),
    ("LOC", "higher", "locations", "higher", "Higher Education Branch", "location"),
    ("ULOC", "higher", "locations", "higher", "University Branch", "location"),
)

# Entity type of a register record, by function code.
FUNCTIONS = {
    "U": "institution",
    "D": "location",
    "B": "board",
    "O": "organization",
    "S": "collaboration",
}

# The catalogue's sector codes. Special (SO) and adult (VE) education have no dedicated sector.
PROGRAM_SECTORS = {
    "PO": "primary",
    "VO": "secondary",
    "MBO": "vocational",
    "HO": "higher",
    "SO": "primary",
    "VE": "vocational",
}
