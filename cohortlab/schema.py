"""Survey vocabulary: variables, components, cycles and fixed codes.

All survey variables are DOUBLE (codes included), keyed by ``SEQN`` (BIGINT) and
``cycle`` (STRING such as '2017-2018').
"""

from __future__ import annotations

KEY = ["SEQN", "cycle"]

# The seven two-year survey cycles, oldest first.
CYCLES = ["2005-2006", "2007-2008", "2009-2010", "2011-2012",
          "2013-2014", "2015-2016", "2017-2018"]
BASE_CYCLE = "2017-2018"

# Survey variables held by each landed component table, in landing order.
COMPONENTS = {
    "demographics": ["RIDAGEYR", "RIAGENDR", "RIDRETH3", "DMDEDUC2", "DMDMARTL",
                     "DMDHHSIZ", "DMDFMSIZ", "INDFMPIR"],
    "body_measures": ["BMXWT", "BMXHT", "BMXBMI", "BMXWAIST", "BMXLEG", "BMXARML", "BMXARMC"],
    "blood_pressure": ["BPXSY1", "BPXDI1", "BPXSY2", "BPXDI2", "BPXSY3", "BPXDI3", "BPXPLS"],
    "lab_chemistry": ["LBXTC", "LBDHDD", "LBXGH", "LBXSAL", "LBXSCR", "LBXSAPSI"],
    "fasting_glucose": ["WTSAF2YR", "LBXGLU"],
    "blood_count": ["LBXWBCSI", "LBXLYPCT", "LBXMCVSI", "LBXRDW"],
    "questionnaire": ["HSD010", "SMQ020", "SMQ040", "DIQ010",
                      "MCQ160B", "MCQ160C", "MCQ160E", "MCQ160F"],
}
MASTER_VARIABLES = [c for cols in COMPONENTS.values() for c in cols]

# Zero decoded from an all-zero IBM float by the transport-file reader (16**-65),
# and the closeness rule used to spot it.
SENTINEL = 5.397605346934028e-79
SENTINEL_ATOL = 1e-85
SENTINEL_RTOL = 1e-5

AGE = "RIDAGEYR"
TARGET = "IS_LONGEVO"
LONGEVITY_AGE = 70
ADULT_AGE = 18

# The 36 model features in cohort column order.
FEATURES = [
    "RIAGENDR", "RIDRETH3", "DMDEDUC2", "DMDMARTL", "DMDHHSIZ", "DMDFMSIZ", "INDFMPIR",
    "BMXWT", "BMXHT", "BMXBMI", "BMXWAIST", "BMXLEG", "BMXARML", "BMXARMC",
    "BPXSY1", "BPXDI1", "BPXSY2", "BPXDI2", "BPXSY3", "BPXDI3", "BPXPLS",
    "LBXTC", "LBXGLU", "LBXGH", "LBDHDD", "LBXSAL", "LBXSCR", "LBXSAPSI",
    "LBXWBCSI", "LBXLYPCT", "LBXMCVSI", "LBXRDW",
    "HSD010", "SMQ020", "DIQ010", "MCQ_CVD",
]
CATEGORICAL = ["RIAGENDR", "RIDRETH3", "DMDEDUC2", "DMDMARTL", "HSD010", "SMQ020", "DIQ010", "MCQ_CVD"]
NUMERIC = [c for c in FEATURES if c not in CATEGORICAL]
PROFILE_COLUMNS = [AGE] + NUMERIC
COHORT_COLUMNS = KEY + [AGE] + FEATURES + [TARGET]

# Questionnaire answers where 7 = refused and 9 = don't know.
NONRESPONSE_COLUMNS = ["HSD010", "SMQ020", "DIQ010", "MCQ160B", "MCQ160C", "MCQ160E", "MCQ160F"]
NONRESPONSE_CODES = [7.0, 9.0]
# Yes(1)/no(2) history of heart failure, coronary disease, heart attack and stroke.
CVD_COLUMNS = ["MCQ160B", "MCQ160C", "MCQ160E", "MCQ160F"]

# Left-closed adult age bands: (label, lower, upper).
AGE_BANDS = [("18-29", 18, 30), ("30-39", 30, 40), ("40-49", 40, 50), ("50-59", 50, 60),
             ("60-69", 60, 70), ("70-79", 70, 80), ("80+", 80, 120)]

# Ten-year mortality: follow-up horizon in months.
MORTALITY_HORIZON_MONTHS = 120
# The eleven always-asked form features of the mortality model.
MORTALITY_NUMERIC = ["RIDAGEYR", "BMXBMI", "BMXWAIST", "BPXSY1", "BPXDI1", "BPXPLS"]
MORTALITY_CATEGORICAL = ["RIAGENDR", "SMQ020", "DIQ010", "MCQ_CVD", "HSD010"]

# Strict 2017-2018 baseline model.
BASELINE_CYCLE = "2017-2018"
BASELINE_COLUMNS = ["SEQN", "RIDAGEYR", "RIAGENDR", "BMXBMI", "DIQ010", "SMQ020", "RIDRETH3",
                    "INDFMPIR", "BMXWAIST", "BPXPLS", "BPXSY_AVG", "BPXDI_AVG", "IS_LONGEVO"]
BASELINE_PREDICTORS = ["RIAGENDR", "BMXBMI", "DIQ010", "SMQ020", "RIDRETH3", "INDFMPIR",
                       "BMXWAIST", "BPXPLS", "BPXSY_AVG", "BPXDI_AVG"]
BASELINE_CATEGORICAL = ["RIAGENDR", "DIQ010", "SMQ020", "RIDRETH3"]

# Per-cycle augmented cohort defaults: base cycle and the older cycles that add 70+.
AUGMENTED_BASE = "2015-2016"
AUGMENTED_OLDER = ["2013-2014", "2011-2012", "2009-2010", "2007-2008"]
