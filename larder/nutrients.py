"""Nutrient column names. All values are amounts per 100 g."""

SUFFIX = "_100g"

# Nutrient columns, in the order defined by the dump format.
NUTRIENTS = tuple("""
    energy_kj_100g energy_kcal_100g energy_100g energy_from_fat_100g fat_100g saturated_fat_100g butyric_acid_100g
    caproic_acid_100g caprylic_acid_100g capric_acid_100g lauric_acid_100g myristic_acid_100g palmitic_acid_100g
    stearic_acid_100g arachidic_acid_100g behenic_acid_100g lignoceric_acid_100g cerotic_acid_100g montanic_acid_100g
    melissic_acid_100g unsaturated_fat_100g monounsaturated_fat_100g omega_9_fat_100g polyunsaturated_fat_100g
    omega_3_fat_100g omega_6_fat_100g alpha_linolenic_acid_100g eicosapentaenoic_acid_100g docosahexaenoic_acid_100g
    linoleic_acid_100g arachidonic_acid_100g gamma_linolenic_acid_100g dihomo_gamma_linolenic_acid_100g
    oleic_acid_100g elaidic_acid_100g gondoic_acid_100g mead_acid_100g erucic_acid_100g nervonic_acid_100g
    trans_fat_100g cholesterol_100g carbohydrates_100g sugars_100g added_sugars_100g sucrose_100g glucose_100g
    fructose_100g lactose_100g maltose_100g maltodextrins_100g starch_100g polyols_100g erythritol_100g fiber_100g
    soluble_fiber_100g insoluble_fiber_100g proteins_100g casein_100g serum_proteins_100g nucleotides_100g salt_100g
    added_salt_100g sodium_100g alcohol_100g vitamin_a_100g beta_carotene_100g vitamin_d_100g vitamin_e_100g
    vitamin_k_100g vitamin_c_100g vitamin_b1_100g vitamin_b2_100g vitamin_pp_100g vitamin_b6_100g vitamin_b9_100g
    folates_100g vitamin_b12_100g biotin_100g pantothenic_acid_100g silica_100g bicarbonate_100g potassium_100g
    chloride_100g calcium_100g phosphorus_100g iron_100g magnesium_100g zinc_100g copper_100g manganese_100g
    fluoride_100g selenium_100g chromium_100g molybdenum_100g iodine_100g caffeine_100g taurine_100g ph_100g
    fruits_vegetables_nuts_100g fruits_vegetables_nuts_dried_100g fruits_vegetables_nuts_estimate_100g
    fruits_vegetables_nuts_estimate_from_ingredients_100g collagen_meat_protein_ratio_100g cocoa_100g chlorophyl_100g
    glycemic_index_100g water_hardness_100g choline_100g phylloquinone_100g beta_glucan_100g inositol_100g
    carnitine_100g sulphate_100g nitrate_100g acidity_100g
    """.split())

MACRONUTRIENTS = ("fat_100g", "carbohydrates_100g", "proteins_100g")
SUGARS = "sugars_100g"
ENERGY = "energy_kcal_100g"


def short_name(nutrient: str) -> str:
    """Return the nutrient name without its unit suffix, as used in result columns such as `avg_fat`."""
    return nutrient.removesuffix(SUFFIX)
