"""Synthetic yearly source files with three accidents, in the publisher's format."""

FILE_TEMPLATES = {
    "caracteristiques": """\
Num_Acc;jour;mois;an;hrmn;lum;dep;com;agg;int;atm;col;adr;lat;long
01;05;3;{year};08:30;1;75;75101;2;1; -1;6;"Rue A; ""B"" ";48,85;2,35
02;9;11;{year};23:57;3;2A;2A004;1;1;1; -1;"";;
03;31;2;{year};10:00;1;13;13001;1;1;1;1;;;
;;;;;;;;;;;;;;
""",
    "lieux": """\
Num_Acc;catr;voie;v1;v2;circ;nbv;vosp;prof;pr;pr1;plan;lartpc;larrout;surf;infra;situ;vma
01;4;;;;2; #ERREUR;0;1;;;1;1,50;7.5;1;0;1;
01;3;;;;1;2;0;1;;;1;;;1;0;1;50
""",
    "vehicules": """\
Num_Acc;id_vehicule;num_veh;senc;catv;obs;obsm;choc;manv;motor;occutc
01;001;A01;1;7;0;2;1;1;1;
01;002;B01;1;33;0;2;1;1;1;
""",
    "usagers": """\
Num_Acc;id_vehicule;num_veh;place;catu;grav;sexe;an_nais;trajet;secu1;secu2;secu3;locp;actp;etatp;id_usager
01;001;A01;1;1;1;1;1980;1;1;0;0;0;0;1;1
01;002;B01;10;3;3;2;;1;1;0;0;0;A;1;2
02;003;A01;1;1;4;1;2001;1;1;0;0;0;0;1;3
03;004;A01;1;1;2;1;1950;1;1;0;0;0;0;1;4
""",
}


def write_yearly_files(source, year, **edits):
    """Write one year's CSV files. `edits` maps a table to an (old, new) text replacement, or to None to skip its file."""
    for table, template in FILE_TEMPLATES.items():
        content = template.format(year=year)
        if table == "usagers" and year < 2021:
            content = "".join(
                line.rpartition(";")[0] + "\n" for line in content.splitlines()
            )
        if replacement := edits.get(table, ("", "")):
            (source / f"{table}-{year}.csv").write_text(content.replace(*replacement))
